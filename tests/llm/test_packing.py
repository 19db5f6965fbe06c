"""Test sequence packing against a brute-force best-fit implementation."""

from collections import Counter, defaultdict
from itertools import batched, islice
from random import Random

import pyarrow as pa
from tokenizers import Tokenizer

from tellerlake.llm.packing import pack, pack_documents, build_training_sequences
from tellerlake.llm.queries import packed_sequences, simhash_groups
from tellerlake.llm.tasks.best_fit import pack_group
from tellerlake.llm.tokenizing import read_tokenizer
from tests.llm.support import (
    create_dataframe,
    make_edge_case_documents,
    prose,
    stored_rows,
    with_conflicting_columns,
    write_corpus,
)

TOKENIZER = Tokenizer.from_str(read_tokenizer())


def validate_and_group_bins(pieces: list, capacity: int) -> dict[int, list]:
    """Group pieces by bin, asserting they fit, are contiguous and share no source or cluster."""
    bins = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.bin_offset, piece.n_tokens)):
        assert piece.bin_offset == sum(other.n_tokens for other in bins[piece.bin_id])
        assert piece.bin_offset + piece.n_tokens <= capacity
        for column in ("source", "cluster_id"):
            assert piece[column] is None or all(
                piece[column] != p[column] for p in bins[piece.bin_id]
            )
        bins[piece.bin_id].append(piece)
    return bins


def assert_pieces_cover_documents(
    pieces: list, documents: list[tuple], capacity: int
) -> None:
    lengths = [
        (doc_id, len(TOKENIZER.encode(text or "").ids) + 1)
        for doc_id, text in documents
    ]
    expected = [
        (doc_id, offset, min(capacity, n - offset))
        for doc_id, n in lengths
        for offset in range(0, n, capacity)
    ]
    assert Counter((p.doc_id, p.doc_offset, p.n_tokens) for p in pieces) == Counter(
        expected
    )


def test_assigns_each_piece_to_best_fit_eligible_bin():
    rng = Random(5)
    pieces = [
        {
            "number": number,
            "group": 0,
            "n_tokens": rng.randint(1, 70),
            "source": rng.choice([None, "a", "a", *"bcdefg"]),
            "cluster_id": rng.randrange(40),
        }
        for number in range(400)
    ]
    bins: dict[int, list] = defaultdict(list)
    for piece in pack_group(pa.Table.from_pylist(pieces), capacity=100).to_pylist():
        eligible_bins = [
            (free_space, bin_id)
            for bin_id, bin_pieces in bins.items()
            if (free_space := 100 - sum(other["n_tokens"] for other in bin_pieces))
            >= piece["n_tokens"]
            if all(other["cluster_id"] != piece["cluster_id"] for other in bin_pieces)
            if piece["source"] is None
            or all(other["source"] != piece["source"] for other in bin_pieces)
        ]
        assert (
            piece["bin_id"] == min(eligible_bins)[1]
            if eligible_bins
            else piece["bin_id"] not in bins
        )
        bins[piece["bin_id"]].append(piece)


def test_short_pieces_from_hot_source_share_bins_with_other_sources():
    sizes = [50] * 10 + [40] * 10
    sources = [*"abcdefghij", *["hot"] * 10]
    id_columns = {name: range(20) for name in ("number", "group", "cluster_id")}
    packed = pack_group(
        pa.table({**id_columns, "n_tokens": sizes, "source": sources}), capacity=100
    )
    assert len(packed["bin_id"].unique()) == 10


def test_query_packs_all_tokens_with_high_bin_utilization(spark, larger_dir):
    pieces = packed_sequences(spark, larger_dir).collect()
    assert_pieces_cover_documents(
        pieces, stored_rows(larger_dir, "documents", "doc_id", "text"), 2048
    )
    assert sum(p.n_tokens for p in pieces) > 0.97 * 2048 * len(
        validate_and_group_bins(pieces, 2048)
    )


def test_query_separates_near_duplicates_regardless_of_doc_id(spark, tmp_path):
    text = prose(1, 20) + " "
    doc_ids = [1, 2, 2, 3, None, None]
    near_duplicates = [
        (doc_id, f"{text * 8}end{n}", None, f"source{n}")
        for n, doc_id in enumerate(doc_ids)
    ]
    rows = [*near_duplicates, (8, prose(2, 20), None, "other"), (9, None, None, None)]
    data_dir = write_corpus(tmp_path, documents=rows)
    assert simhash_groups(spark, data_dir).filter("component_id = 1").count() == len(
        near_duplicates
    )
    pieces = packed_sequences(spark, data_dir).collect()
    assert_pieces_cover_documents(pieces, [row[:2] for row in rows], 2048)
    assert len({piece.bin_id for piece in pieces if piece.doc_id in doc_ids}) == len(
        near_duplicates
    )
    assert len(validate_and_group_bins(pieces, 2048)) == len(near_duplicates)


def test_packs_all_edge_case_documents(spark):
    docs = with_conflicting_columns(
        create_dataframe(spark, "documents", make_edge_case_documents())
    )
    pieces = pack_documents(docs, capacity=512).collect()
    assert_pieces_cover_documents(pieces, make_edge_case_documents(), 512)
    validate_and_group_bins(pieces, 512)


def test_training_sequences_contain_every_token_exactly_once(spark):
    docs = with_conflicting_columns(
        create_dataframe(spark, "documents", make_edge_case_documents())
    )
    actual = Counter()
    for sequence in build_training_sequences(docs, capacity=512).collect():
        ids, pieces = iter(sequence.ids), zip(sequence.doc_ids, sequence.lengths)
        actual.update((doc_id, tuple(islice(ids, length))) for doc_id, length in pieces)
        assert len(sequence.ids) == sum(sequence.lengths) <= 512
    tokenized_docs = [
        (doc_id, [*TOKENIZER.encode(text or "").ids, 0])
        for doc_id, text in make_edge_case_documents()
    ]
    assert actual == Counter(
        (doc_id, piece) for doc_id, ids in tokenized_docs for piece in batched(ids, 512)
    )


def test_hot_source_and_cluster_are_spread_across_groups_regardless_of_partitioning(
    spark,
):
    items = spark.range(900).selectExpr(
        "id AS doc_id",
        "IF(id < 300, 0, id % 20) AS source",
        "IF(id >= 600, -1, id) AS cluster_id",
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN -5 ELSE id % 100 END AS n_tokens",
    )
    pieces = pack(items, capacity=100, group_pieces=150).collect()
    assert sorted(piece.doc_id for piece in pieces) == list(range(900))
    assert len(validate_and_group_bins(pieces, 100)) < 500
    assert sorted(
        pack(items.repartition(5), 100, group_pieces=150).collect()
    ) == sorted(pieces)
