"""Score texts with a log-bilinear language model trained on the full training corpus.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The most frequent tokens
each have their own unit in the neural model. Every other word is hashed by prefix to a shared spelling unit and
gets a fraction of that unit's probability proportional to its smoothed count. The model is therefore normalised
over the full vocabulary plus one unknown word per spelling unit.

Spark counts all tokens. Each task then trains on its own partition, and the weights are averaged after each round.
Only a bounded head of the vocabulary is broadcast. Counts for tail words are looked up with a join, which has no
hot keys because all frequent words are in the head.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from curbflow.llm.batches import (
    to_list_array,
    map_texts,
    offsets,
    split_words,
    slice_texts,
)
from curbflow.llm.corpus import text_of
from curbflow.llm.log_bilinear import LogBilinear, NoiseContrastiveTrainer
from curbflow.scratch import materialize

SMOOTHING = 0.1

# Cannot collide with a real word because texts are lowercased.
END_TOKEN = "END"

_AVERAGING_SHARDS = 128
_SCORE_SCHEMA = "struct<n_tokens: bigint, head_log_counts: double, log_rates: double, tail: array<string>>"


@dataclass(frozen=True)
class Settings:
    """Vocabulary sizes and training hyperparameters.

    Up to `head_words` words are broadcast. Of these, the top `predicted_words` get their own output unit and the top
    `context_words` their own context unit. `rounds` is the cumulative fraction of texts trained on after each round;
    the short first round is a warm-up that aligns the embedding dimensions across tasks.
    """

    head_words: int = 2**17
    predicted_words: int = 8192
    context_words: int = 768
    spelling_units: int = 512
    dimension: int = 16
    noise_units: int = 12
    rounds: tuple[float, ...] = (0.1, 1.0)


@dataclass(frozen=True)
class HeadVocabulary:
    """The most frequent tokens in rank order, their counts, and each unit's smoothed count (spelling units first)."""

    words: pa.StringArray
    counts: np.ndarray
    unit_mass: np.ndarray
    settings: Settings

    def examples(self, texts: pa.StringArray) -> "Examples":
        settings = self.settings
        tokens, bounds = tokenize(texts)
        ranks = pc.index_in(tokens, self.words).fill_null(-1).to_numpy()
        spelling_ids = _spelling_units(tokens, settings.spelling_units)
        units, contexts = (
            np.where(
                (ranks >= 0) & (ranks < vocab_size),
                settings.spelling_units + ranks,
                spelling_ids,
            )
            for vocab_size in (settings.predicted_words, settings.context_words)
        )
        histories = np.empty((2, len(units)), np.int64)
        for history in histories[::-1]:
            contexts = np.roll(contexts, 1)
            contexts[bounds[:-1]] = self.n_contexts - 1
            history[:] = contexts
        return Examples(tokens, bounds, ranks, histories, units)

    @property
    def n_contexts(self) -> int:
        """The number of context units. The last one is the start-of-text padding."""
        return self.settings.spelling_units + self.settings.context_words + 1

    @property
    def unigram(self) -> np.ndarray:
        return self.unit_mass / self.unit_mass.sum()


@dataclass(frozen=True)
class Examples:
    """A batch of tokenized texts, with each token's head rank (-1 if absent), two context units and target unit."""

    tokens: pa.StringArray
    bounds: np.ndarray
    ranks: np.ndarray
    histories: np.ndarray
    units: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the `count` per `word`, the total and distinct training token counts, and the trained network."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    head: HeadVocabulary
    network: LogBilinear


def fit_language_model(
    docs: DataFrame, settings: Settings = Settings()
) -> LanguageModel:
    """Count tokens and train on every `text`. Null texts are treated as empty, and rows are not deduplicated.

    With empty input, every token is unknown. Words with equal counts are ranked lexicographically.
    The counts are exact, but the network weights depend slightly on how the rows are partitioned.
    """
    texts = docs.select(text_of().alias("text"))
    partial_counts = texts.mapInArrow(
        partial(_count_tokens, settings), "word string, spelling int, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("word", "spelling").agg(F.sum("count").alias("count"))
    )
    head, n_tokens, n_distinct = _build_head_vocabulary(counts, settings)

    broadcast = docs.sparkSession.sparkContext.broadcast
    network = LogBilinear.start(head.n_contexts, head.unigram, settings.dimension)
    split_key = pmod(xxhash64("text"), lit(2**20)) / 2**20
    for round_number, (start, end) in enumerate(pairwise([0, *settings.rounds])):
        train = partial(
            _train_partition, head, broadcast(network.parts()), round_number
        )
        task_weights = texts.filter(
            (split_key >= start) & (split_key < end)
        ).mapInArrow(train, "shard int, weighted binary")
        shards = (
            task_weights.repartition("shard")
            .mapInArrow(_average_shards, "shard int, mean binary")
            .collect()
        )
        if shards:
            network = network.with_values(
                np.concatenate([np.frombuffer(mean) for _, mean in sorted(shards)])
            )
    return LanguageModel(counts, n_tokens, n_distinct, head, network)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row of `docs` (`doc_id`, `text`).

    `score` is the text's log10 probability under the model, `base_score` is the smoothed unigram baseline, and
    `n_known` is the number of tokens seen in training. Null or blank texts consist of the end token only. Texts are
    never truncated. Null ids and duplicate rows are preserved, and empty input yields empty output. Other columns
    are ignored.
    """
    normalisers = docs.sparkSession.sparkContext.broadcast(
        model.network.log_normalisers()
    )
    score = partial(_score_texts, model.head, model.network, normalisers)
    scored = docs.select(
        "doc_id", map_texts("text", _SCORE_SCHEMA, lambda: score).alias("scored")
    )
    # Materialize so that both sides of the join below see the same row ids.
    scored = materialize(
        scored.select(monotonically_increasing_id().alias("row"), "doc_id", "scored.*")
    )

    tail_stats = (
        scored.select("row", explode("tail").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            count("*").alias("tail_known"),
            F.sum(F.log10(col("count") + SMOOTHING)).alias("tail_log_counts"),
        )
    )
    log_counts = (
        col("head_log_counts")
        + zeroifnull("tail_log_counts")
        + col("unknown") * log10(SMOOTHING)
    )
    log_total = log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    return (
        scored.withColumn("n_tail", size("tail"))
        .join(tail_stats, "row", "left")
        .withColumn("unknown", col("n_tail") - zeroifnull("tail_known"))
        .select(
            "doc_id",
            "n_tokens",
            (col("n_tokens") - col("unknown")).alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts + col("log_rates")).alias("score"),
        )
    )


def tokenize(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return the flattened tokens of all texts and the offsets that delimit each text."""
    return split_words(
        pc.binary_join_element_wise(pc.ascii_lower(texts), END_TOKEN, " ")
    )


def _spelling_units(words: pa.StringArray, n_units: int) -> np.ndarray:
    """Hash each word's first three bytes into one of `n_units` buckets."""
    prefixes = pc.binary_slice(words.cast(pa.binary()), 0, 3).dictionary_encode()
    prefix_ints = np.array(
        [int.from_bytes(prefix) for prefix in prefixes.dictionary.to_pylist()], np.int64
    )
    return ((prefix_ints * 2654435761 >> 16) % n_units).astype(np.int32)[
        prefixes.indices.to_numpy()
    ]


def _count_tokens(
    settings: Settings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (texts,) in (batch.columns for batch in batches):
        tokens = pa.chunked_array(
            tokenize(texts[rows])[0] for rows in slice_texts(texts)
        )
        words, counts = tokens.value_counts().flatten()
        spelling_ids = _spelling_units(words, settings.spelling_units)
        yield pa.record_batch(
            {"word": words, "spelling": spelling_ids, "count": counts}
        )


def _build_head_vocabulary(
    counts: DataFrame, settings: Settings
) -> tuple[HeadVocabulary, int, int]:
    """Return the head vocabulary and the total and distinct token counts.

    The frequency cutoff is the lowest level that fits in the head, in a log2 histogram with eight levels per doubling.
    """
    counts = counts.withColumn("level", floor(8 * log2("count")))
    totals = counts.groupingSets([["level"], ["spelling"]], "level", "spelling").agg(
        F.sum("count"), count("*")
    )
    mass = np.full(settings.spelling_units, SMOOTHING)
    histogram = {}
    for level, spelling_id, n_tokens, n_words in totals.collect():
        if level is None:
            mass[spelling_id] += n_tokens + SMOOTHING * n_words
        else:
            histogram[level] = n_tokens, n_words
    levels = sorted(histogram, reverse=True)
    n_tokens, n_words = (
        np.array([histogram[level] for level in levels], np.int64).reshape(-1, 2).T
    )
    head_levels = levels[
        : np.searchsorted(n_words.cumsum(), settings.head_words, side="right")
    ]

    head = counts.filter(col("level").isin(head_levels)).toArrow()
    head = head.sort_by([("count", "descending"), ("word", "ascending")])
    predicted = head.slice(0, settings.predicted_words)
    predicted_mass = predicted["count"].to_numpy() + SMOOTHING
    mass = np.maximum(
        mass - np.bincount(predicted["spelling"].to_numpy(), predicted_mass, len(mass)),
        SMOOTHING,
    )
    ranked_words = head["word"].cast(pa.string()).combine_chunks()
    unit_mass = np.concatenate([mass, predicted_mass])
    return (
        HeadVocabulary(ranked_words, head["count"].to_numpy(), unit_mass, settings),
        int(n_tokens.sum()),
        int(n_words.sum()),
    )


def _train_partition(
    head: HeadVocabulary,
    start: Broadcast,
    round_number: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and yield the weights in shards, each prefixed with the number of training tokens."""
    seed = (round_number, TaskContext.get().partitionId())
    trainer = NoiseContrastiveTrainer(
        LogBilinear(*start.value), head.unigram, head.settings.noise_units, seed
    )
    n_tokens = 0
    for (texts,) in (batch.columns for batch in batches):
        for rows in slice_texts(texts):
            examples = head.examples(texts[rows])
            trainer.train(examples.histories, examples.units)
            n_tokens += len(examples.units)
    if n_tokens:
        shards = np.array_split(trainer.model.flat(), _AVERAGING_SHARDS)
        payloads = [np.insert(shard, 0, n_tokens).tobytes() for shard in shards]
        yield pa.record_batch(
            {"shard": np.arange(len(shards), dtype=np.int32), "weighted": payloads}
        )


def _average_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums, token_counts = {}, {}
    for batch in batches:
        for shard, payload in zip(batch["shard"].to_pylist(), batch["weighted"]):
            values = np.frombuffer(payload.as_py(), np.float32).astype(np.float64)
            sums[shard] = sums.get(shard, 0) + values[0] * values[1:]
            token_counts[shard] = token_counts.get(shard, 0) + values[0]
    if sums:
        means = [(sums[shard] / token_counts[shard]).tobytes() for shard in sums]
        yield pa.record_batch(
            {"shard": pa.array(list(sums), pa.int32()), "mean": means}
        )


def _score_texts(
    head: HeadVocabulary,
    network: LogBilinear,
    normalisers: Broadcast,
    texts: pa.StringArray,
) -> pa.Array:
    """Compute each text's partial log10 scores and collect its tail tokens.

    A token's probability is its smoothed count times a rate: its unit's probability divided by its unit's mass.
    """
    examples = head.examples(texts)
    in_tail = examples.ranks < 0
    text_starts = examples.bounds[:-1]
    log_counts = np.append(np.log10(head.counts + SMOOTHING), 0)[examples.ranks]
    unit_log_probs = network.log_probabilities(
        examples.histories, examples.units, normalisers.value
    )
    log_rates = (unit_log_probs - np.log(head.unit_mass)[examples.units]) / log(10)
    columns = {
        "n_tokens": np.diff(examples.bounds),
        "head_log_counts": np.add.reduceat(log_counts, text_starts),
        "log_rates": np.add.reduceat(log_rates, text_starts),
        "tail": to_list_array(
            offsets(in_tail)[examples.bounds], examples.tokens.filter(in_tail)
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
