"""Score documents with a log-bilinear language model trained on the whole corpus.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token. The
network predicts the most frequent words and maps all others to a single ``RARE`` token, whose
probability is distributed according to word counts. The counts stay in a table that is joined to
the documents, so the vocabulary can be any size. All unseen words count as one unknown word.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.sql import exprs
from orderloom.llm.arrays import to_list_array, matrix_to_list_array, split_words
from orderloom.llm.log_bilinear import LogBilinear, NetworkConfig, build_contexts
from orderloom.llm.tasks import (
    BATCH_BYTES,
    Columns,
    select_id_and_text,
    map_partitions,
    map_slices,
    ensure_parallelism,
    slices,
    text_sample_hash,
    sanitize_text,
)
from orderloom.operators.joins import lookup_join
from orderloom.operators.reuse import materialize, materialize_with_metrics
from orderloom.operators.sizes import MEGABYTE

SMOOTHING = 0.1
# The most frequent words are broadcast for local lookup. These two limits cap the broadcast size.
COMMON_WORDS = 1 << 19
COMMON_WORD_BYTES = 32

# Model replicas are averaged at these percentiles of the corpus. The short warm-up round gives all
# tasks a common starting point, so their later updates can be averaged meaningfully.
AVERAGING_POINTS = (0, 15, 100)
AVERAGED_BLOCK_VALUES = 1_024
SLICE_BYTES = BATCH_BYTES + MEGABYTE
SLICES_PER_COUNT_BATCH = 4

# The first two token IDs are reserved for special tokens; word IDs follow.
RARE, END, FIRST_WORD = 0, 1, 2


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words by descending count. The network uses the first ``modelled``."""

    words: pa.Array
    counts: np.ndarray
    modelled: int

    def places(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the lexicon, or the lexicon size if it is missing."""
        return pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()

    def tokens(
        self, word_indices: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert lexicon indices to token IDs and offsets, appending ``END`` to each text."""
        token_ids = np.where(
            word_indices < self.modelled, word_indices + FIRST_WORD, RARE
        )
        return np.insert(token_ids, offsets[1:], END), offsets + np.arange(len(offsets))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``uncommon`` holds ``word`` and ``count`` for words outside the lexicon."""

    network: LogBilinear
    lexicon: Lexicon
    uncommon: DataFrame
    texts: int
    words: int
    distinct_words: int


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.ascii_lower(texts))


def fit_language_model(
    docs: DataFrame, network: NetworkConfig = NetworkConfig(), min_count: int = 3
) -> LanguageModel:
    """Count all tokens in the ``text`` column and train on them for one epoch.

    Each task trains a replica of the network on its partition, and the replicas are averaged. The
    weights therefore vary slightly with the input partitioning; the counts do not. The network's
    vocabulary only includes words seen at least ``min_count`` times. Empty input produces a model
    with an empty vocabulary.
    """
    texts = ensure_parallelism(docs).select(sanitize_text())
    # Tasks already pre-aggregate their counts, so skip Spark's map-side partial aggregation.
    partial_counts = map_partitions(
        texts, _count_words, "word string, count bigint"
    ).repartition("word")
    word_counts, metrics = materialize_with_metrics(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        words="coalesce(sum(count), 0)",
        distinct_words="count(*)",
    )
    total_words = metrics["words"]
    distinct_words = metrics["distinct_words"]

    is_short = F.octet_length("word") <= COMMON_WORD_BYTES
    is_common = is_short & (
        F.col("count") >= _common_word_threshold(word_counts.filter(is_short))
    )
    common_words = (
        word_counts.filter(is_common)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    common_counts = common_words["count"].to_numpy()
    vocab_size = min(network.words, int((common_counts >= min_count).sum()))
    lexicon = Lexicon(common_words["word"].combine_chunks(), common_counts, vocab_size)

    num_docs = docs.count()
    vocab_counts = common_counts[:vocab_size]
    model = LogBilinear(
        np.concatenate([[total_words - vocab_counts.sum(), num_docs], vocab_counts])
        + SMOOTHING,
        network,
    )
    vocabulary = Lexicon(
        lexicon.words.take(np.arange(vocab_size)), vocab_counts, vocab_size
    )
    percentile = text_sample_hash() % 100
    for start, stop in pairwise(AVERAGING_POINTS):
        model.state = _train_and_average(
            texts.filter(percentile.between(start, stop - 1)), model, vocabulary
        )
    return LanguageModel(
        model,
        lexicon,
        word_counts.filter(~is_common),
        num_docs,
        total_words,
        distinct_words,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        return pa.Table.from_struct_array(
            pc.value_counts(_tokenize_words(batch["text"])[0])
        )

    non_empty_counts = (
        table for table in map(count_batch, slices(batches, SLICE_BYTES)) if len(table)
    )
    for tables in batched(non_empty_counts, SLICES_PER_COUNT_BATCH):
        totals = pa.concat_tables(tables).group_by("values", use_threads=False)
        totals = totals.aggregate([("counts", "sum")])
        for batch in totals.to_batches():
            yield {"word": batch["values"], "count": batch["counts_sum"]}


def _common_word_threshold(word_counts: DataFrame) -> float:
    """Return the lowest count threshold that selects at most ``COMMON_WORDS`` words."""
    histogram = word_counts.groupBy(F.col("count").alias("times")).count()
    buckets = histogram.orderBy(F.desc("times")).take(COMMON_WORDS)
    cumulative = zip(buckets, accumulate(num_words for _, num_words in buckets))
    return min(
        (bucket.times for bucket, num_words in cumulative if num_words <= COMMON_WORDS),
        default=math.inf,
    )


def _train_and_average(
    texts: DataFrame, model: LogBilinear, lexicon: Lexicon
) -> np.ndarray:
    """Train one replica of ``model`` per partition and return their token-weighted mean state."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast((model, lexicon))
    shape = math.ceil(model.state.size / AVERAGED_BLOCK_VALUES), AVERAGED_BLOCK_VALUES

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        replica = copy.deepcopy(broadcast_model.value[0])
        vocabulary = broadcast_model.value[1]
        tokens_seen = 0
        for batch in slices(batches, slice_bytes=SLICE_BYTES):
            words, offsets = _tokenize_words(batch["text"])
            tokens, offsets = vocabulary.tokens(vocabulary.places(words), offsets)
            replica.learn(
                build_contexts(tokens, offsets, replica.network.context, END),
                tokens,
                tokens_seen,
            )
            tokens_seen += len(tokens)
        if tokens_seen:
            values = matrix_to_list_array(np.resize(replica.state, shape))
            yield {
                "block": np.arange(shape[0]),
                "tokens": [tokens_seen] * shape[0],
                "values": values,
            }

    def average_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros(shape)
        weights = np.zeros(shape[0], np.int64)
        for batch in batches:
            blocks = batch["block"].to_numpy()
            token_counts = batch["tokens"].to_numpy()
            values = batch["values"].flatten().to_numpy().reshape(-1, shape[1])
            np.add.at(sums, blocks, values * token_counts[:, None])
            np.add.at(weights, blocks, token_counts)
        local_blocks = np.flatnonzero(weights)
        means = (sums[local_blocks] / weights[local_blocks, None]).astype(np.float32)
        yield {
            "block": local_blocks,
            "tokens": weights[local_blocks],
            "values": matrix_to_list_array(means),
        }

    schema = "block int, tokens bigint, values array<float>"
    replicas = map_partitions(texts, train_partition, schema).repartition("block")
    means = map_partitions(replicas, average_blocks, schema).toArrow().sort_by("block")
    if not len(means):
        return model.state
    return np.resize(pc.list_flatten(means["values"]).to_numpy(), model.state.shape)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the log10 probability of its full text.

    The output also has ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and
    ``base_score``, the log10 probability under a smoothed unigram model. Null texts are treated as
    empty and contain only the end token. Rows are scored independently, regardless of ``doc_id``.
    """
    partial_scores = _score_partitions(
        select_id_and_text(ensure_parallelism(docs)), model
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    occurrences = partial_scores.selectExpr("row", "explode(uncommon) AS word")
    uncommon_stats = (
        lookup_join(occurrences, model.uncommon, "word", "row")
        .groupBy("row")
        .agg(
            *exprs(
                "count(*) AS joined",
                f"sum(log10(1 + count / {SMOOTHING}D)) AS joined_gain",
            )
        )
    )

    train_tokens = model.words + model.texts
    vocab_counts = model.lexicon.counts[: model.lexicon.modelled]
    unseen_log_prob = _unseen_score(
        train_tokens, model.distinct_words + (model.texts > 0)
    )
    unseen_log_prob_given_rare = _unseen_score(
        model.words - vocab_counts.sum(), model.distinct_words - len(vocab_counts)
    )
    joined_gain = F.coalesce("joined_gain", F.lit(0.0))
    return partial_scores.join(uncommon_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        F.expr("n_known + coalesce(joined, 0) AS n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("n_tokens") * unseen_log_prob + F.col("gain") + joined_gain).alias(
            "base_score"
        ),
        (
            F.col("network")
            + F.col("n_rare") * unseen_log_prob_given_rare
            + F.col("rare_gain")
            + joined_gain
        ).alias("score"),
    )


def _unseen_score(tokens: int, num_distinct: int) -> float:
    return math.log10(SMOOTHING / (tokens + SMOOTHING * (num_distinct + 1)))


def _score_partitions(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute partial scores from the lexicon and network, and list each text's ``uncommon`` words.

    A word's *gain* is the log10 ratio of its smoothed count to that of an unseen word.
    """
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        (model.network, model.lexicon)
    )
    end_token_count = model.texts

    def score_batch(batch: pa.RecordBatch) -> Columns:
        network, lexicon = broadcast_model.value
        words, word_offsets = _tokenize_words(batch["text"])
        word_indices = lexicon.places(words)
        tokens, offsets = lexicon.tokens(word_indices, word_offsets)
        counts = np.insert(
            np.append(lexicon.counts, 0)[word_indices],
            word_offsets[1:],
            end_token_count,
        )
        gains = np.log10(1 + counts / SMOOTHING)
        contexts = build_contexts(tokens, offsets, network.network.context, END)
        token_metrics = {
            "n_known": counts > 0,
            "gain": gains,
            "n_rare": tokens == RARE,
            "rare_gain": gains * (tokens == RARE),
            "network": network.log_probabilities(contexts, tokens) / math.log(10),
        }
        uncommon_positions = np.flatnonzero(word_indices == len(lexicon.words))
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            **{
                name: np.add.reduceat(values, offsets[:-1])
                for name, values in token_metrics.items()
            },
            "uncommon": to_list_array(
                words.take(uncommon_positions),
                np.searchsorted(uncommon_positions, word_offsets),
            ),
        }

    schema = (
        "doc_id bigint, n_tokens bigint, n_known bigint, gain double, n_rare bigint, "
        "rare_gain double, network double, uncommon array<string>"
    )
    return map_slices(texts, score_batch, schema, slice_bytes=SLICE_BYTES)
