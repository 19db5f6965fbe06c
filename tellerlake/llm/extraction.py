"""Extract the main text of web pages with a linear-chain conditional random field (CRF).

A page is a sequence of leaf blocks: the runs of text between block-level tags. Features describe
each block's ancestors, the roles implied by their names, its position and its text. Viterbi
decoding labels the whole sequence. The selected blocks have their character references decoded and
whitespace collapsed, and are joined with newlines.

A labelled page consists of ``html`` and the expected ``text``. When no manual labels are available,
``label_by_landmarks`` derives them from pages with semantic article markup, and
``generate_example_pages`` adds layouts that those pages do not cover.

A null or empty page, or one without an article, yields an empty string. Malformed HTML is parsed on
a best-effort basis. Each row is processed independently.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from tellerlake.llm.crf_training import fit_crf
from tellerlake.llm.example_pages import generate_example_pages
from tellerlake.llm.tasks.page_blocks import (
    LinearChainCRF,
    labelled_chains,
    landmark_text,
)
from tellerlake.runtime import materialize

MAX_PAGES = 1_000

_SAMPLE_GROWTH_FACTOR = 8


def label_by_landmarks(pages: DataFrame, max_pages: int = MAX_PAGES // 4) -> DataFrame:
    """Sample and label up to ``max_pages`` pages whose headline is inside an article element.

    Eligibility is only known after parsing, so a hash-based sample is expanded until it contains
    enough eligible pages or covers every page with an article tag.
    """
    label_udf = arrow_udf(
        lambda batch: pa.array(
            [landmark_text(page.as_py()) for page in batch], pa.string()
        ),
        "string",
    ).asNondeterministic()
    candidates = pages.select("html").filter(col("html").rlike("(?i)<article"))
    num_candidates = candidates.count()
    cutoff = 2 * max_pages
    bucket = pmod(xxhash64("html"), lit(max(num_candidates, 1)))
    while True:
        labelled = (
            candidates.filter(bucket < cutoff)
            .withColumn("text", label_udf("html"))
            .dropna()
        )
        sample = materialize(
            labelled.orderBy(bucket, "html").limit(max_pages), "labelled-pages"
        )
        if cutoff >= num_candidates or sample.count() == max_pages:
            return sample
        cutoff *= _SAMPLE_GROWTH_FACTOR


@dataclass(frozen=True)
class MainTextExtractor:
    model: LinearChainCRF

    @classmethod
    def fit(
        cls, labelled_pages: DataFrame, max_pages: int = MAX_PAGES
    ) -> MainTextExtractor:
        """Train on at most ``max_pages`` labelled pages. A very long page counts as several."""
        sequences = labelled_pages.select("html", "text").mapInArrow(
            labelled_chains, "features array<array<string>>, labels array<boolean>"
        )
        sample = (
            sequences.orderBy(xxhash64("features", "labels")).limit(max_pages).toArrow()
        )
        return cls(
            fit_crf(sample["features"].to_pylist(), sample["labels"].to_pylist())
        )

    @classmethod
    def fit_unlabelled(cls, pages: DataFrame) -> MainTextExtractor:
        """Train on crawled pages labelled by their HTML landmarks, plus synthetic example pages."""
        return cls.fit(
            label_by_landmarks(pages).union(generate_example_pages(pages.sparkSession))
        )

    def extract(self, html: Column | str = "html") -> Column:
        model = self.model
        main_text_udf = arrow_udf(
            lambda batch: pa.array(
                [model.main_text(page.as_py()) for page in batch], pa.string()
            ),
            "string",
        )
        return main_text_udf(html)
