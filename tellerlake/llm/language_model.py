"""Score texts with a hidden Markov language model and a unigram baseline.

Tokens are words with A-Z lowercased, plus one end-of-text token per text. Spark counts all training
tokens. Each word that occurs at least five times gets its own model symbol. Rarer words share one
additional symbol and split its probability in proportion to their smoothed counts, so both models
are distributions over the same events: each training word, and "unseen".

Baum-Welch runs over all training tokens: tasks compute expected counts, and Spark aggregates them.
Scoring runs the scaled forward algorithm over each full text. Tasks receive a bounded lexicon of
frequent words. Counts and emissions for all other words stay in tables, which grow with the corpus
and are joined to the distinct words of each block of texts. During training, each task processes a
bundle of blocks sequentially, so a word's emissions and counts are shuffled once per bundle.

A null text is treated as empty. Every row is counted and scored, including duplicates.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_first,
    asc_nulls_last,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from tellerlake.llm.tasks import markov, weight_pages
from tellerlake.llm.tasks.lexicon import Lexicon, count_tokens, encode_blocks
from tellerlake.llm.tasks.weight_pages import (
    PAGE_ENTRIES,
    decode_entries,
    to_pages,
    decode_weights,
)
from tellerlake.operators.frames import union_all
from tellerlake.runtime import materialize, new_scratch_dir, temporary_scratch

HIDDEN_STATES = 12
ITERATIONS = 5
MAX_LEXICON_WORDS = 200_000

_MAX_LEXICON_WORD_BYTES = 64
_MIN_SYMBOL_COUNT = 5
_STEPS_PER_DOUBLING = 8
_WORDS_PER_BUNDLE = 1_500_000
_TOKENS_PER_BUNDLE = 2**25
_BATCH_BYTES = 4 * 2**20

# Lower page numbers are reserved for rows of the in-memory table sent to each task.
_FIRST_STORED_PAGE = 2**20


@dataclass(frozen=True)
class LanguageModel:
    """A hidden Markov language model with a unigram baseline.

    ``counts`` holds every training ``word`` and its ``count``; ``lexicon`` holds the frequent ones.
    ``chain`` holds the emissions for lexicon symbols. Every other symbol has an ``entry`` in
    ``counts`` that locates its weights in the ``stored`` pages.
    """

    counts: DataFrame
    lexicon: Lexicon
    chain: markov.HiddenMarkov
    stored: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        states: int = HIDDEN_STATES,
        iterations: int = ITERATIONS,
        symbols: int | None = None,
        listed_words: int = MAX_LEXICON_WORDS,
    ) -> LanguageModel:
        """Train on the ``text`` column. At most ``listed_words`` words are sent to every task.

        The number of symbols is unlimited by default. Set ``symbols`` only to get a smaller model,
        in which at most that many lexicon words have their own symbol.
        """
        texts = docs.select(lit(None).alias("doc_id"), "text")
        partial_counts = texts.select("text").mapInArrow(
            count_tokens, "word string, count bigint"
        )
        counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        counts = materialize(counts, "word-counts")
        lexicon = _build_lexicon(counts, listed_words, symbols)

        is_stored = (
            (col("count") >= _MIN_SYMBOL_COUNT)
            & ~_is_in_lexicon(lexicon)
            & (symbols is None)
        )
        entry_id = _FIRST_STORED_PAGE * PAGE_ENTRIES + monotonically_increasing_id()
        stored_words = materialize(
            counts.filter(is_stored).withColumn("entry", entry_id), "stored-words"
        )
        num_stored, stored_tokens = stored_words.agg(
            F.count("*"), F.sum("count")
        ).first()
        lexicon = replace(lexicon, stored=num_stored, stored_tokens=stored_tokens or 0)
        counts = stored_words.unionByName(
            counts.filter(~is_stored), allowMissingColumns=True
        )

        spark = docs.sparkSession
        emissions_dir = new_scratch_dir(spark, "emissions")
        _clean_up_shuffle_files(spark)
        with temporary_scratch(spark), _limit_batch_size(spark):
            bundles = _TrainingBundles.of(texts, lexicon, stored_words)
            unigram_probs = materialize(
                _unigram_pages(stored_words, lexicon, states), "word-shares"
            )
            chain = markov.HiddenMarkov.guess(lexicon.symbol_shares(), states)
            model = cls(counts, lexicon, chain, unigram_probs)
            for _ in range(iterations):
                model = model._improved(bundles, unigram_probs)
            model.stored.write.parquet(emissions_dir)
        return replace(
            model, stored=spark.read.schema(weight_pages.SCHEMA).parquet(emissions_dir)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities.

        ``base_score`` comes from the unigram model and ``score`` from the hidden Markov model.
        """
        _clean_up_shuffle_files(docs.sparkSession)
        with _limit_batch_size(docs.sparkSession):
            blocks = _encoded(docs, self.lexicon)
        word_refs = materialize(_oov_words_by_block(blocks, self.counts), "word-uses")
        _clean_up_shuffle_files(docs.sparkSession)
        words = self._with_weights(word_refs.filter("page IS NOT NULL")).unionByName(
            word_refs.filter("page IS NULL"), allowMissingColumns=True
        )
        schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
        score_block = partial(markov.score, lexicon=self.lexicon, chain=self.chain)
        return _apply_per_block(score_block, blocks, words, schema)

    def _improved(
        self, bundles: _TrainingBundles, unigram_probs: DataFrame
    ) -> LanguageModel:
        """Run one Baum-Welch iteration, smoothing emissions toward ``unigram_probs``."""
        _clean_up_shuffle_files(unigram_probs.sparkSession)
        states = self.chain.states
        prior_weight = (self.lexicon.symbols + self.lexicon.stored + 1) / 4
        float32_chain = replace(self.chain, table=self.chain.table.astype(np.float32))
        e_step = partial(markov.expect, chain=float32_chain)
        sums = (
            union_all([self._with_weights(bundles.words), bundles.blocks])
            .repartitionById(bundles.count, "bundle")
            .sortWithinPartitions(asc_nulls_first("block"), asc_nulls_last("page"))
            .mapInArrow(e_step, weight_pages.SCHEMA)
            .withColumn("factor", lit(1.0))
            .unionByName(unigram_probs.withColumn("factor", lit(prior_weight)))
            .repartition("page")
            .sortWithinPartitions("page")
            .mapInArrow(
                partial(weight_pages.add_up, states=states),
                f"{weight_pages.SCHEMA}, totals array<double>",
            )
        )
        sums = materialize(sums, "expected-counts")
        is_stored = col("page") >= _FIRST_STORED_PAGE
        expected_counts = np.zeros_like(self.chain.table)
        for batch in sums.filter(~is_stored).toArrow().to_batches():
            expected_counts[decode_entries(batch)] = decode_weights(batch, states)
        stored = sums.filter(is_stored)
        totals = stored.agg(
            *(zeroifnull(F.sum(col("totals")[i])) for i in range(states))
        )
        prior = prior_weight * self.lexicon.symbol_shares()
        chain = self.chain.improved(expected_counts, prior, np.array(totals.first()))
        return replace(self, chain=chain, stored=stored.drop("totals"))

    def _with_weights(self, word_refs: DataFrame) -> DataFrame:
        combined = word_refs.unionByName(self.stored, allowMissingColumns=True)
        return (
            combined.repartition("page")
            .sortWithinPartitions("page", col("weights").isNull())
            .mapInArrow(
                partial(weight_pages.fill_in, states=self.chain.states), combined.schema
            )
        )


@dataclass(frozen=True)
class _TrainingBundles:
    """Training texts partitioned into ``count`` bundles, each with a vocabulary that fits a task.

    ``words`` holds the distinct ``places`` (page offsets) per ``bundle`` and ``page``. ``blocks``
    holds two kinds of rows per block: its encoded texts and, for each page, the ``stored_ranks``
    that the block assigns to those words.
    """

    count: int
    words: DataFrame
    blocks: DataFrame

    @classmethod
    def of(
        cls, texts: DataFrame, lexicon: Lexicon, stored_words: DataFrame
    ) -> _TrainingBundles:
        blocks = _encoded(texts, lexicon)
        word_refs = (
            _oov_words_by_block(blocks, stored_words)
            .drop("counts")
            .withColumnRenamed("ranks", "stored_ranks")
        )
        word_refs = materialize(word_refs, "word-uses")
        num_refs = word_refs.agg(F.sum(size("places"))).first()[0] or 0
        min_bundles = math.ceil(
            max(num_refs / _WORDS_PER_BUNDLE, lexicon.tokens / _TOKENS_PER_BUNDLE)
        )
        num_bundles = max(
            min_bundles, texts.sparkSession.sparkContext.defaultParallelism
        )

        # A block id holds the task id in its high 32 bits and a per-task index in its low 32 bits.
        bundle_id = expr(
            f"int((shiftright(block, 32) + block % {2**32}) % {num_bundles})"
        )
        offsets = sort_array(array_distinct(flatten(collect_list("places"))))
        words = word_refs.groupBy(bundle_id.alias("bundle"), "page").agg(
            offsets.alias("places")
        )
        combined = union_all([word_refs, blocks.select("block", "lengths", "ranks")])
        return cls(
            num_bundles,
            materialize(words, "bundle-words"),
            combined.withColumn("bundle", bundle_id),
        )


def _apply_per_block(
    func: Callable, blocks: DataFrame, words: DataFrame, schema: str
) -> DataFrame:
    return (
        blocks.select("block", "doc_ids", "lengths", "ranks")
        .groupBy("block")
        .cogroup(words.groupBy("block"))
        .applyInArrow(
            lambda block_texts, block_words: func(block_texts, block_words), schema
        )
    )


def _build_lexicon(
    counts: DataFrame, listed_words: int, symbols: int | None
) -> Lexicon:
    """Build a lexicon of at most ``listed_words`` words, using a histogram to set a count cutoff."""
    histogram = (
        counts.groupBy(floor(log2("count") * _STEPS_PER_DOUBLING))
        .agg(
            F.min("count").alias("least"),
            F.count("*").alias("words"),
            F.sum("count").alias("n"),
        )
        .collect()
    )
    histogram.sort(key=lambda bucket: -bucket.least)
    cumulative_words = accumulate(bucket.words for bucket in histogram)
    cutoffs = [
        bucket.least
        for bucket, n in zip(histogram, cumulative_words)
        if n <= listed_words
    ]
    is_frequent = col("count") >= min(cutoffs) if cutoffs else lit(False)
    vocab = counts.filter(
        is_frequent & (octet_length("word") <= _MAX_LEXICON_WORD_BYTES)
    ).toArrow()
    vocab = vocab.sort_by([("count", "descending"), ("word", "ascending")])
    vocab_counts = vocab["count"].to_numpy()
    return Lexicon(
        words=vocab["word"].combine_chunks(),
        counts=vocab_counts,
        symbols=int((vocab_counts[:symbols] >= _MIN_SYMBOL_COUNT).sum()),
        tokens=sum(bucket.n for bucket in histogram),
        distinct=sum(bucket.words for bucket in histogram),
    )


def _is_in_lexicon(lexicon: Lexicon) -> Column:
    is_frequent = (
        col("count") >= int(lexicon.counts[-1]) if len(lexicon.words) else lit(False)
    )
    return is_frequent & (octet_length("word") <= _MAX_LEXICON_WORD_BYTES)


def _encoded(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    schema = (
        "block bigint, doc_ids array<bigint>, lengths array<bigint>, ranks binary, "
        "first_rank int, new_words array<string>"
    )
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    return materialize(
        texts.mapInArrow(partial(encode_blocks, lexicon=lexicon), schema), "ranks"
    )


def _oov_words_by_block(blocks: DataFrame, words: DataFrame) -> DataFrame:
    """Join out-of-vocabulary words to ``words`` and group the matches by ``block`` and ``page``."""
    oov_words = blocks.select(
        "block", "first_rank", posexplode("new_words").alias("at", "word")
    )
    matched = oov_words.selectExpr("block", "first_rank + at AS ranks", "word").join(
        words, "word"
    )
    return _group_by_page(matched, ["block"], "ranks")


def _group_by_page(words: DataFrame, keys: list[str], *columns: str) -> DataFrame:
    """Group by ``keys`` and ``page``, collecting arrays of ``places``, ``counts`` and ``columns``."""
    offset = (col("entry") % PAGE_ENTRIES).cast("smallint")
    word_struct = struct(offset.alias("places"), col("count").alias("counts"), *columns)
    return (
        words.groupBy(*keys, expr(f"entry DIV {PAGE_ENTRIES}").alias("page"))
        .agg(collect_list(word_struct).alias("words"))
        .select(
            *keys, "page", *(f"words.{name}" for name in ("places", "counts", *columns))
        )
    )


def _unigram_pages(words: DataFrame, lexicon: Lexicon, states: int) -> DataFrame:
    """Build weight pages that assign each word its unigram probability in every state."""

    def compute_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in (batch.slice(i, 1) for i in range(len(batch))):
                unigram_probs = lexicon.shares(page["counts"].flatten().to_numpy())
                yield to_pages(
                    decode_entries(page), np.tile(unigram_probs[:, None], states)
                )

    return _group_by_page(words, []).mapInArrow(compute_weights, weight_pages.SCHEMA)


@contextmanager
def _limit_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batch size in bytes.

    Rows are large, and both the JVM and Python hold a batch in off-heap memory.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, _BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def _clean_up_shuffle_files(spark: SparkSession) -> None:
    """Trigger garbage collection, as Spark keeps shuffle files until their plans are collected."""
    gc.collect()
    spark._jvm.System.gc()
