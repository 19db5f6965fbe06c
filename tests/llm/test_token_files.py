"""Test that token files round-trip the exact IDs produced by tokenizing each full text."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tellerlake.llm.queries import token_file_index
from tellerlake.llm.tasks import segments, simple8b, tokens
from tellerlake.llm.tasks.tokens import Encoder
from tellerlake.llm.token_files import read_token_files, write_token_files
from tellerlake.llm.tokenizing import read_tokenizer
from tests.llm.support import (
    create_dataframe,
    make_edge_case_documents,
    prose,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

TOKENIZER = Tokenizer.from_str(read_tokenizer())
ENCODER = Encoder(read_tokenizer())
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)

variable_width_ints = st.integers(0, 32).flatmap(
    lambda bits: st.integers(0, 2**bits - 1)
)
runs = st.tuples(variable_width_ints, st.integers(1, 300))
text_fragments = [*"aZ7  \n\n\t'.,!<|é \u0085 漢🙂\x00", "'s", "'ll", "<|endoftext|>"]


def encode_text(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@HYPOTHESIS_SETTINGS
@given(st.lists(runs, max_size=12))
def test_simple8b_round_trips_in_full_and_per_block(runs):
    ids = np.array([value for value, count in runs for _ in range(count)], np.uint32)
    packed = simple8b.encode(ids)
    block_size = simple8b.BLOCK_IDS
    assert packed.decode().tolist() == ids.tolist()
    for block in range(len(packed.offsets) - 1):
        assert (
            packed.decode(block, block + 1).tolist()
            == ids[block * block_size :][:block_size].tolist()
        )


def test_simple8b_picks_densest_selector_and_escapes_large_ids():
    ids = [0] * 240 + [1] * 60 + [1023] * 6 + [32767] * 4 + [50_000, 2**32 - 1, 7]
    packed = simple8b.encode(np.array(ids, np.uint32))
    assert simple8b.COUNTS[packed.words >> 60].tolist() == [240, 60, 6, 4, 3]
    assert packed.escapes.tolist() == [2**32 - 1]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(text_fragments), max_size=30).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, counts = ENCODER.encode(pa.array(texts, pa.string()))
    assert counts.tolist() == [len(encode_text(text)) for text in texts]
    assert ids.tolist() == [token for text in texts for token in encode_text(text)]


def test_encoding_is_correct_after_word_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 20)
    for text in (prose(seed, 30, vocabulary=60) for seed in range(10)):
        assert ENCODER.encode(pa.array([text]))[0].tolist() == encode_text(text)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = read_tokenizer(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    ids, _ = Encoder(tokenizer_json).encode(pa.array(["It's  Here.", None]))
    assert ids.tolist() == encode_text(
        "It's  Here.", Tokenizer.from_str(tokenizer_json)
    )


def test_token_file_index_matches_tokenizer_output(spark, sample_dir):
    rows = sorted(stored_rows(sample_dir, "documents", "doc_id", "text"))
    ids_per_doc = [np.array([*encode_text(text), 0], "<u4") for _, text in rows]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (row[0], offset, len(ids), zlib.crc32(ids))
        for row, offset, ids in zip(rows, offsets, ids_per_doc)
    ]
    assert collect_sorted_rows(token_file_index(spark, sample_dir)) == expected


def test_edge_case_documents_round_trip_in_order_through_multi_segment_files(
    spark, tmp_path
):
    session = spark.newSession()
    output_dir = tmp_path / "tokens"
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    docs = with_conflicting_columns(
        create_dataframe(session, "documents", make_edge_case_documents())
    )
    write_token_files(docs, str(output_dir), end_id=2**31, segments_per_file=2)

    rows = (
        read_token_files(session, str(output_dir))
        .toArrow()
        .sort_by("place")
        .to_pylist()
    )
    actual = [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist()) for row in rows
    ]
    expected = [
        (doc_id, [*encode_text(text), 2**31])
        for doc_id, text in make_edge_case_documents()
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert [row[:1] for row in actual] == collect_sorted_rows(docs.select("doc_id"))

    files = sorted(output_dir.glob("part-*"))
    assert len(files) == 3
    with pytest.raises(ValueError, match="cut short"):
        list(segments.parse_segments(files[0].read_bytes()[:-9]))
