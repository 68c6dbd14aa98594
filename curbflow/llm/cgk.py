"""An index for finding candidate windows of a word sequence within a small edit distance of an indexed item.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step emits
the current word, then advances or stays based on a random bit determined by the step and the word. Walks over two
sequences that differ by a few edits quickly resynchronize, so their outputs differ in few positions, which maps
edit distance to Hamming distance. A signature samples a few positions of one output. Repetitions with new random
bits and positions are added until the target fraction of edited items retains at least one signature.

Word ids are positive integers. Sequences are zero-padded, and a walk stops advancing once it reaches the padding.
"""

from dataclasses import dataclass

import numpy as np

from curbflow.llm.batches import expand_ranges, offsets

OOV_WORD_ID = 1
SAMPLED_POSITIONS = 4

_NGRAM_SIZE = 3
_RECALL_TRIALS = 1000
_MAX_REPETITIONS = 4096
_WALK_BATCH_SIZE = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Walks:
    """Walk parameters per step and repetition: a multiplier for the random bit and a weight (zero unless sampled)."""

    coins: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(
        cls, window_size: int, repetitions: int, rng: np.random.Generator
    ) -> "Walks":
        """Sample walks of `2 * window_size` steps, since a walk advances on every other step on average."""
        coins, weights = (
            rng.integers(
                2**32, size=(2, 2 * window_size, repetitions, 1), dtype=np.uint32
            )
            | 1
        )
        return cls(
            coins,
            weights * (rng.random(coins.shape).argsort(axis=0) < SAMPLED_POSITIONS),
        )

    def signatures(self, windows: np.ndarray) -> np.ndarray:
        """Return a signature per repetition and window: the repetition index packed with the sampled words' hash."""
        padded = np.pad(_hash_words(windows), [(0, 0), (0, 1)])
        positions = np.tile(
            np.arange(len(windows)) * padded.shape[1], (self.repetitions, 1)
        )
        hashes = np.zeros(positions.shape, np.uint32)
        for coin, weight in zip(self.coins, self.weights):
            words = padded.take(positions)
            hashes += words * weight
            positions += words * coin >= 2**31
        return np.arange(self.repetitions)[:, None] << 32 | hashes

    @property
    def repetitions(self) -> int:
        return self.coins.shape[1]

    def blocks(self, rows: np.ndarray) -> list[np.ndarray]:
        """Split the rows into batches whose walks fit in the CPU cache."""
        return np.array_split(
            rows, len(rows) * self.repetitions // _WALK_BATCH_SIZE + 1
        )


@dataclass(frozen=True)
class WindowIndex:
    """Sorted signatures of items of similar length, each paired with its item index.

    One edit changes at most three word trigrams, so a matching window has at least `least_grams` trigrams that
    also occur in some item. Windows with fewer are pruned before embedding, which introduces no false negatives.
    """

    size: int
    walks: Walks
    signatures: np.ndarray
    items: np.ndarray
    known_grams: np.ndarray
    least_grams: int
    recall: float

    @classmethod
    def build(
        cls,
        items: np.ndarray,
        windows: np.ndarray,
        edits: np.ndarray,
        target_recall: float,
    ) -> "WindowIndex":
        """Index each item's row of `windows`, tolerating up to the corresponding number of `edits`."""
        size = windows.shape[1]
        rng = np.random.default_rng(windows.shape[1])
        walks, recall = _calibrate_walks(windows, edits, target_recall, rng)
        signatures = np.hstack(
            [walks.signatures(batch) for batch in walks.blocks(windows)]
        ).ravel()
        order = np.argsort(signatures)
        ngram_filter = np.zeros(1 << (16 * windows.size).bit_length(), bool)
        ngram_filter[hash_ngrams(windows) & (len(ngram_filter) - 1)] = True
        min_ngrams = size - _NGRAM_SIZE + 1 - _NGRAM_SIZE * int(edits.max())
        return cls(
            size,
            walks,
            signatures[order],
            items[order % len(items)],
            ngram_filter,
            min_ngrams,
            recall,
        )

    def search(self, words: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        """Return a (window start, item index) row for each window and item that share a signature."""
        cum_hits = offsets(self.known_grams[ngrams & (len(self.known_grams) - 1)])
        span = self.size - _NGRAM_SIZE + 1
        candidates = [np.empty(0, np.int64)]
        for starts in self.walks.blocks(
            np.flatnonzero(cum_hits[span:] - cum_hits[:-span] >= self.least_grams)
        ):
            if len(starts):
                signatures = self.walks.signatures(
                    words[starts[:, None] + np.arange(self.size)]
                ).ravel()
                lower = np.searchsorted(self.signatures, signatures)
                hits = np.flatnonzero(
                    self.signatures.take(lower, mode="clip") == signatures
                )
                hit, entry = expand_ranges(
                    lower[hits],
                    np.searchsorted(self.signatures, signatures[hits], "right"),
                )
                candidates.append(
                    np.unique(starts[hits[hit] % len(starts)] << 32 | self.items[entry])
                )
        return np.column_stack(np.divmod(np.concatenate(candidates), 2**32))


def hash_ngrams(words: np.ndarray) -> np.ndarray:
    """Hash every word trigram along the last axis."""
    hashes = np.uint64(0)
    words = words.astype(np.uint64)
    for offset in range(_NGRAM_SIZE):
        hashes = (
            hashes + words[..., offset : words.shape[-1] - _NGRAM_SIZE + 1 + offset]
        ) * _HASH_MULTIPLIER
    return (hashes >> 32).view(np.int64)


def _hash_words(words: np.ndarray) -> np.ndarray:
    """Hash word ids to non-zero pseudorandom values, so that different words get independent random bits."""
    mixed = words.astype(np.uint64) * _HASH_MULTIPLIER
    return ((mixed ^ mixed >> 29) * _HASH_MULTIPLIER >> 32).astype(np.uint32) | 1


def _calibrate_walks(
    windows: np.ndarray,
    edits: np.ndarray,
    target_recall: float,
    rng: np.random.Generator,
) -> tuple[Walks, float]:
    """Add repetitions until `target_recall` is reached on items with the maximum allowed number of random edits."""
    trials = rng.integers(len(windows), size=_RECALL_TRIALS)
    edited = np.array(
        [
            _apply_random_edits(windows[trial].tolist(), edits[trial], rng)
            for trial in trials
        ]
    )
    originals, batches = windows[trials], []
    while not batches or len(edited) > (1 - target_recall) * _RECALL_TRIALS:
        if sum(walks.repetitions for walks in batches) >= _MAX_REPETITIONS:
            raise ValueError(
                f"a recall of {target_recall} is out of reach; allow fewer edits"
            )
        batches.append(Walks.draw(windows.shape[1], 8, rng))
        missed = (
            batches[-1].signatures(originals) != batches[-1].signatures(edited)
        ).all(axis=0)
        originals = originals[missed]
        edited = edited[missed]
    walks = Walks(
        np.hstack([walks.coins for walks in batches]),
        np.hstack([walks.weights for walks in batches]),
    )
    return walks, 1 - len(edited) / _RECALL_TRIALS


def _apply_random_edits(
    window: list[int], n_edits: int, rng: np.random.Generator
) -> list[int]:
    size = len(window)
    for n_deleted, n_inserted in rng.choice([(1, 1), (1, 0), (0, 1)], n_edits):
        position = rng.integers(len(window))
        window[position : position + n_deleted] = [OOV_WORD_ID] * n_inserted
    return (window + [OOV_WORD_ID] * size)[:size]
