"""Token ids and counts from a pretrained tokenizer, using the ``tokenizers`` library."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tellerlake.llm.tasks.tokens import count_tokens, encode_texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer definition, defaulting to the byte-level BPE in ``TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def broadcast_tokenizer(
    spark: SparkSession, path: str | None = None
) -> Broadcast[dict]:
    """Broadcast a tokenizer definition to the executors, so only the driver needs the file."""
    return spark.sparkContext.broadcast({"definition": read_tokenizer(path)})


def token_count(text: Column | str, tokenizer: Broadcast[dict]) -> Column:
    """Count tokens, including the end-of-document token. Null text is treated as empty."""
    return arrow_udf(lambda texts: count_tokens(texts, tokenizer), "bigint")(text)


def token_ids(
    text: Column | str, tokenizer: Broadcast[dict], end_id: int = END_ID
) -> Column:
    """Encode text as token ids followed by ``end_id``. Null text is treated as empty."""
    return arrow_udf(
        lambda texts: encode_texts(texts, tokenizer, end_id), "array<int>"
    )(text)
