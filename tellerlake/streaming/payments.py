"""Settle a stream of payment requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tellerlake.plans.ledger.books import Books
from tellerlake.sources.store import Commit
from tellerlake.streaming.sink import StreamTarget


class LiveBooks(Books, StreamTarget):
    """Ledger that posts each micro-batch against the previous batch's closing balances.

    Batches must arrive in ascending ranges of request ids. A late request, arriving after higher
    ids were settled, is processed on arrival because settled payments are never reversed.
    """

    def apply(self, commit: Commit, batch_df: DataFrame) -> None:
        self.post_into(commit, batch_df)

    def read(self) -> DataFrame:
        return self.decisions()
