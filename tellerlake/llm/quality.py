"""Text quality classifier based on a generalised additive model with pairwise interactions.

The features are twenty document-level text statistics, such as the fraction of uppercase letters
or repeated words; no other column affects the score. Each feature, and each of a few feature pairs,
has a lookup table that can be inspected and plotted. The log-odds are the sum of the lookups.

Null text is treated as empty. Training ignores null ids and labels other than 0 and 1.
With no labels, every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from tellerlake.llm.boosting import fit_additive_model
from tellerlake.llm.rows import bounded_sample
from tellerlake.llm.tasks.additive import AdditiveModel
from tellerlake.llm.tasks.arrays import as_lists
from tellerlake.llm.tasks.text_statistics import STATISTICS, compute_text_statistics

MIN_QUALITY_SCORE = 0.3
MAX_LABELS = 50_000


@dataclass(frozen=True)
class QualityClassifier:
    model: AdditiveModel

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS
    ) -> QualityClassifier:
        """Train on a sample of at most ``max_labels`` ids that have a ``quality`` in ``labels``.

        Multiple labels for the same id are averaged into one example. Only the sampled ids are
        broadcast, and only their features are collected to the driver.
        """
        valid_labels = labels.filter(
            col("quality").isin(0, 1) & col("doc_id").isNotNull()
        )
        targets = valid_labels.groupBy("doc_id").agg(avg("quality").alias("target"))
        features_udf = arrow_udf(
            lambda texts: as_lists(
                compute_text_statistics(texts).ravel(),
                np.full(len(texts), len(STATISTICS)),
            ),
            "array<double>",
        )
        examples = (
            docs.select("doc_id", "text")
            .join(broadcast(bounded_sample(targets, "doc_id", max_labels)), "doc_id")
            .select("doc_id", "target", features_udf("text").alias("values"))
            .groupBy("doc_id", "target")
            .agg(F.min("values").alias("values"))
            .toArrow()
            .sort_by("doc_id")
        )
        features = examples["values"].combine_chunks().flatten().to_numpy()
        features = features.reshape(-1, len(STATISTICS))
        return cls(fit_additive_model(features, examples["target"].to_numpy()))

    def score(self, text: Column | str = "text") -> Column:
        """Return the predicted probability that the text has label 1."""
        model = self.model
        score_udf = arrow_udf(
            lambda texts: pa.array(model.probability(compute_text_statistics(texts))),
            "double",
        )
        return score_udf(text)

    def keep(self, docs: DataFrame, min_score: float = MIN_QUALITY_SCORE) -> DataFrame:
        """Filter to rows whose text scores at least ``min_score``, leaving them unchanged."""
        return docs.filter(self.score() >= min_score)
