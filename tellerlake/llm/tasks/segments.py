"""Binary segment format for token files. All numbers are little-endian.

header     the magic bytes ``SIMPLE8B``; then, as int64, the first document's ``place`` and
           the counts of documents, offset rows, words and escapes
documents  per document, as int64: its id, a null flag (1 if null) and its token count
offsets    per block, as uint32: its word offset and escape offset; then the totals
words      Simple-8b words, uint64
escapes    ids that were too wide to pack, as uint64 to keep all words aligned
end marker ``ENDS8BV1``
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from tellerlake.llm.tasks.arrays import as_binaries, text_slices
from tellerlake.llm.tasks.simple8b import PackedIds, encode
from tellerlake.llm.tasks.tokens import SLICE_BYTES, Encoder

MAGIC, END_MARK = b"SIMPLE8B", b"ENDS8BV1"

_HEADER_FORMAT = "<8s5q"


def write(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast[dict], end_id: int
) -> Iterator[pa.RecordBatch]:
    """Encode documents with consecutive ``place`` values as segments, without the end marker."""
    for batch in batches:
        for chunk in text_slices(batch["text"], SLICE_BYTES):
            docs = batch[chunk]
            ids, counts = Encoder.of(tokenizer).encode(docs["text"])
            packed = encode(np.insert(ids, np.cumsum(counts), end_id))
            doc_ids = docs["doc_id"]
            doc_table = np.column_stack(
                [doc_ids.fill_null(0), doc_ids.is_null(), counts + 1]
            ).astype("<i8")
            sections = [
                doc_table,
                packed.offsets,
                packed.words,
                packed.escapes.astype("<u8"),
            ]
            header = struct.pack(
                _HEADER_FORMAT, MAGIC, docs["place"][0].as_py(), *map(len, sections)
            )
            segment = b"".join([header, *(section.tobytes() for section in sections)])
            yield pa.record_batch({"segment": pa.array([segment], pa.binary())})


def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode the documents in each file's ``content``, one segment at a time."""
    for batch in batches:
        for content in batch["content"]:
            for first_position, doc_table, packed in parse_segments(
                content.as_buffer()
            ):
                doc_ids, is_null, counts = doc_table.T
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids, mask=is_null.astype(bool)),
                        "place": first_position + np.arange(len(doc_table)),
                        "n_tokens": counts,
                        "ids": as_binaries(packed.decode(), counts),
                    }
                )


def parse_segments(
    content: bytes | pa.Buffer,
) -> Iterator[tuple[int, np.ndarray, PackedIds]]:
    """Yield each segment's first ``place``, document table and packed ids, without copying."""
    remaining = np.frombuffer(content, np.uint8)
    while len(remaining):
        magic, first_position, *lengths = struct.unpack_from(_HEADER_FORMAT, remaining)
        sizes = [
            struct.calcsize(_HEADER_FORMAT),
            *np.multiply(lengths, (24, 8, 8, 8)),
            len(END_MARK),
        ]
        _, doc_table, offsets, words, escapes, end_marker, remaining = np.split(
            remaining, np.cumsum(sizes)
        )
        if (magic, end_marker.tobytes()) != (MAGIC, END_MARK):
            raise ValueError("Not a token file, or one that is cut short")
        packed = PackedIds(
            offsets.view("<u4").reshape(-1, 2), words.view("<u8"), escapes.view("<u8")
        )
        yield first_position, doc_table.view("<i8").reshape(-1, 3), packed
