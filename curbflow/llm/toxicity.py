"""Compression-based toxicity scoring: measure the bytes saved on a text window by a toxic-text dictionary.

Two zstandard dictionaries are trained, one on toxic and one on ordinary documents. Toxic documents consist
mostly of ordinary words, so their dictionary contains only discriminative words. A window's compressed length
is the sum of its individually compressed words' lengths. This keeps the surrounding context from affecting
the comparison, and lets a task compress each distinct word once.

A text is scored by its most toxic window, so abuse in a long document is not diluted. The minimum saving per word
and the toxicity threshold per window are calibrated on held-out texts.
"""

from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from zstandard import STRATEGY_LAZY

from curbflow.functions.columns import ColumnOrName
from curbflow.llm import sampling
from curbflow.llm.batches import (
    BatchCache,
    TextFunction,
    map_texts,
    segment_ids,
    dictionary_encode_normalized_words,
)
from curbflow.llm.compression import make_compressed_length_function

SAMPLE_SIZE = 4000
PASSAGE_CHARS = 4000
DICTIONARY_BYTES = 64 * 1024
WINDOW_WORDS = 200
CALIBRATION_FOLDS = 4

# A stem (word prefix) indicates toxicity if its frequency ratio and log-likelihood ratio exceed these thresholds.
_STEM_BYTE_LENGTHS = range(4, 11)
_MIN_STEM_RATIO = 8
_MIN_STEM_EVIDENCE = 11
_MIN_WORD_RATIO = 3

# zstandard stores very short input uncompressed, so each word is padded to trigger compression.
_PADDED_WORD_TEMPLATE = b" %b " + bytes(24)
_COMPRESSION_PARAMS = {
    "strategy": STRATEGY_LAZY,
    "min_match": 4,
    "search_log": 6,
    "hash_log": 17,
    "chain_log": 16,
}


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier. Per-word byte savings are ignored below `least_saving` and capped at `most_saving`.

    The score is the sigmoid of `slope` times the maximum window saving plus `intercept`.
    """

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    window_words: int = WINDOW_WORDS
    least_saving: int = 3
    most_saving: int = 3
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the toxicity probability. Null or blank text scores the same as text without toxic words."""

        def make_scorer() -> TextFunction:
            cached_savings = BatchCache(self.word_savings())

            def score_batch(texts: pa.StringArray) -> pa.Array:
                words, codes, bounds = dictionary_encode_normalized_words(texts)
                savings = np.array(
                    cached_savings(words.cast(pa.binary()).to_pylist()), np.int64
                )[codes]
                return pa.array(
                    _sigmoid(
                        self.slope * self.worst_windows(savings, bounds)
                        + self.intercept
                    )
                )

            return score_batch

        return map_texts(text, "double", make_scorer)

    def word_savings(self) -> Callable[[list[bytes]], list[int]]:
        """Return a function computing each word's saving: its ordinary minus its toxic compressed length."""
        toxic_lengths = make_compressed_length_function(
            self.toxic_dictionary, **_COMPRESSION_PARAMS
        )
        ordinary_lengths = make_compressed_length_function(
            self.ordinary_dictionary, **_COMPRESSION_PARAMS
        )

        def compute_savings(words: list[bytes]) -> list[int]:
            padded_words = list(map(_PADDED_WORD_TEMPLATE.__mod__, words))
            return (
                ordinary_lengths(padded_words) - toxic_lengths(padded_words)
            ).tolist()

        return compute_savings

    def worst_windows(self, savings: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each text's maximum saving over `window_words` consecutive words.

        Only windows starting at a word that reaches `least_saving` need to be checked.
        """
        starts = np.flatnonzero(savings >= self.least_saving)
        text_idx = np.searchsorted(bounds, starts, side="right") - 1
        prefix_sums = np.concatenate(
            [[0], np.minimum(savings[starts], self.most_saving).cumsum()]
        )
        ends = np.searchsorted(
            starts, np.minimum(starts + self.window_words, bounds[text_idx + 1])
        )
        max_savings = np.zeros(len(bounds) - 1)
        np.maximum.at(max_savings, text_idx, prefix_sums[ends] - prefix_sums[:-1])
        return max_savings


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row of `docs` (`doc_id`, `text`), returning `doc_id`, `score` and `predicted` (1 if score >= 0.5).

    Rows are scored independently and without truncation. Null IDs and duplicate rows are preserved, and empty input
    produces empty output. Null or empty text scores the same as text without toxic words. Other columns are ignored.
    """
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that `score_toxicity` would classify as toxic, preserving all columns."""
    return docs.filter(model.score() < 0.5)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    passage_chars: int = PASSAGE_CHARS,
) -> ToxicityModel:
    """Fit a toxicity model on the `docs` (`doc_id`, `text`) that have `labels` (`doc_id`, `toxic` as 0 or 1).

    Uses a roughly class-balanced sample of at most `sample_size` documents, with at most `passage_chars`
    characters from each. Null labels and IDs are skipped, and documents are deduplicated by ID, keeping the
    first text in sort order. If either class has no texts, the model classifies everything as non-toxic.
    """
    binary_labels = labels.select("doc_id", col("toxic").cast("boolean").alias("label"))
    counts = sampling.count_labels(binary_labels)
    sampled_labels = broadcast(
        sampling.draw(binary_labels, "doc_id", counts, sample_size)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
    )
    texts = sampling.collect_texts(
        sampling.sample_passages(sample.agg(F.min("text").alias("text")), passage_chars)
    )
    if not (texts[True] and texts[False]):
        return ToxicityModel(b"", b"", intercept=-np.inf)
    return _calibrate_model(
        _TrainingSample(texts[True], texts[False]),
        toxic_share=counts[True] / sum(counts.values()),
    )


class _TrainingSample:
    """Dictionary-encoded training texts, with the label and calibration fold of each text."""

    def __init__(self, toxic_texts: list[str], ordinary_texts: list[str]):
        words, self.codes, self.bounds = dictionary_encode_normalized_words(
            pa.array(toxic_texts + ordinary_texts)
        )
        self.words = words.cast(pa.binary()).to_pylist()
        self.is_toxic = np.arange(len(self.bounds) - 1) < len(toxic_texts)
        self.fold = np.arange(len(self.is_toxic)) % CALIBRATION_FOLDS
        self.text = segment_ids(self.bounds)

    def train(self, text_mask: np.ndarray) -> ToxicityModel:
        """Train both dictionaries on the texts selected by `text_mask`."""
        toxic, ordinary = (
            self._word_counts(text_mask & (self.is_toxic == label))
            for label in (True, False)
        )
        toxic_words = _find_discriminative_words(toxic, ordinary)
        ordinary_words = (
            word for word, _ in ordinary.most_common() if word not in toxic_words
        )
        return ToxicityModel(
            _build_dictionary(word for word, _ in toxic_words.most_common()),
            _build_dictionary(ordinary_words),
        )

    def held_out_savings(self) -> np.ndarray:
        """Return the out-of-fold saving for every word of every text."""
        savings = np.zeros(len(self.codes), np.int64)
        for fold in range(CALIBRATION_FOLDS):
            in_fold = (self.fold == fold)[self.text]
            codes, inverse = np.unique(self.codes[in_fold], return_inverse=True)
            fold_savings = self.train(self.fold != fold).word_savings()(
                [self.words[code] for code in codes.tolist()]
            )
            savings[in_fold] = np.array(fold_savings, np.int64)[inverse]
        return savings

    def _word_counts(self, text_mask: np.ndarray) -> Counter:
        """Count each word once per distinct preceding word, so duplicate texts do not inflate the counts."""
        bigrams = (self.codes.astype(np.int64) << 32 | np.roll(self.codes, 1))[
            text_mask[self.text]
        ]
        bigrams.sort()
        codes, counts = np.unique(
            bigrams[np.diff(bigrams, prepend=-1) != 0] >> 32, return_counts=True
        )
        return Counter(
            dict(zip(map(self.words.__getitem__, codes.tolist()), counts.tolist()))
        )


def _find_discriminative_words(toxic: Counter, ordinary: Counter) -> Counter:
    """Return the words strongly overrepresented in toxic text. Grouping by prefix catches rare inflections."""
    odds = (toxic.total() + 1) / (ordinary.total() + 1)
    candidates = [
        word
        for word, count in toxic.items()
        if count > _MIN_WORD_RATIO * odds * ordinary[word]
    ]
    words = np.array(
        [
            word[: _STEM_BYTE_LENGTHS[-1]] + b" "
            for word in (*candidates, *toxic, *ordinary)
        ],
        "S",
    )
    is_discriminative = np.zeros(len(candidates), bool)
    for stem_length in _STEM_BYTE_LENGTHS:
        stems = (
            pa.array(words.astype(f"S{stem_length}"))
            .dictionary_encode()
            .indices.to_numpy()
        )
        candidate_stems, toxic_stems, ordinary_stems = np.split(
            stems, [len(candidates), len(candidates) + len(toxic)]
        )
        n_toxic = np.bincount(toxic_stems, list(toxic.values()), len(stems))[
            candidate_stems
        ]
        n_ordinary = np.bincount(ordinary_stems, list(ordinary.values()), len(stems))[
            candidate_stems
        ]
        expected_ordinary = (n_toxic + n_ordinary) / (1 + odds)
        llr = n_toxic * np.log(
            n_toxic / expected_ordinary / odds
        ) + n_ordinary * np.log(np.maximum(n_ordinary, 1) / expected_ordinary)
        is_discriminative |= (n_toxic > _MIN_STEM_RATIO * odds * n_ordinary) & (
            llr > _MIN_STEM_EVIDENCE
        )
    return Counter(
        {
            word: toxic[word]
            for word, selected in zip(candidates, is_discriminative)
            if selected
        }
    )


def _build_dictionary(words_by_frequency: Iterable[bytes]) -> bytes:
    """Build a dictionary from words in descending frequency order, reversed to minimize match offsets."""
    retained_words = b" ".join(words_by_frequency)[:DICTIONARY_BYTES].split()
    return b" %b " % b" ".join(reversed(retained_words)) + b"\n" * 8


def _calibrate_model(sample: _TrainingSample, toxic_share: float) -> ToxicityModel:
    """Grid search the per-word saving limits and return the model with the lowest log loss on out-of-fold savings."""
    model = sample.train(np.ones_like(sample.is_toxic))
    savings = sample.held_out_savings()
    fits = []
    for min_saving in range(2, 7):
        for max_saving in (min_saving, 2 * min_saving):
            candidate = replace(model, least_saving=min_saving, most_saving=max_saving)
            loss, slope, intercept = _fit_logistic(
                candidate.worst_windows(savings, sample.bounds), sample.is_toxic
            )
            fits.append((loss, replace(candidate, slope=slope, intercept=intercept)))
    _, best = min(fits, key=lambda fit: fit[0])
    # Apply a prior correction to the intercept, since toxic texts are oversampled relative to the corpus.
    return replace(
        best,
        intercept=best.intercept + _logit(toxic_share) - _logit(sample.is_toxic.mean()),
    )


def _fit_logistic(
    window_savings: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float, float]:
    """Fit by Newton's method and return (loss, slope, intercept). An L2 penalty keeps them finite on separable data."""
    features = np.column_stack([window_savings, np.ones(len(window_savings))])
    weights = np.zeros(2)
    penalty = np.array([1, 0.01])
    for _ in range(30):
        probability = _sigmoid(features @ weights)
        hessian = (features.T * probability * (1 - probability)) @ features + np.diag(
            penalty
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probability - is_toxic) + penalty * weights
        )
    return (
        np.logaddexp(0, np.where(is_toxic, -1, 1) * (features @ weights)).sum(),
        *weights.tolist(),
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def _logit(probability: float) -> float:
    return log(probability / (1 - probability))
