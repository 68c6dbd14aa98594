"""Find repeated n-grams in a token stream using a suffix array."""

from functools import reduce

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sort_suffixes(
    tokens: np.ndarray, prefix_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix start indices sorted by their first `prefix_length` tokens, and a mask marking each new prefix.

    Uses prefix doubling: ranks for the first k tokens give the ranks for the first 2k. Tokens must be non-negative.
    """
    ranks = tokens.astype(np.int64) + 1
    sorted_length = 1
    while True:
        step = min(sorted_length, prefix_length - sorted_length)
        keys = ranks << 32 | np.pad(ranks, (0, step))[step:]
        order = np.argsort(keys)
        is_new_prefix = np.diff(keys[order], prepend=-1) != 0
        sorted_length += step
        if sorted_length >= prefix_length or is_new_prefix.all():
            return order, is_new_prefix
        ranks[order] = np.cumsum(is_new_prefix)


def max_page_frequency(
    tokens: np.ndarray, page_ids: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return, for each token, the highest distinct page count of any n-gram covering it (1 if none is shared).

    Suffixes starting with the same n-gram are adjacent in the suffix array, and longer repeats are chains of
    overlapping n-grams. Each page must end with a unique sentinel token.
    """
    order, is_new_prefix = sort_suffixes(tokens, ngram_size)
    ngram_ids = np.empty(len(tokens), np.int64)
    ngram_ids[order] = np.cumsum(is_new_prefix) - 1
    return max_over_covering_ngrams(
        count_distinct_pages(ngram_ids, page_ids)[ngram_ids], ngram_size
    )


def count_distinct_pages(ngram_ids: np.ndarray, page_ids: np.ndarray) -> np.ndarray:
    """Count distinct pages per n-gram, given the n-gram id and page id of each occurrence."""
    packed_pairs = np.sort(ngram_ids << 32 | page_ids)
    return np.bincount(packed_pairs[np.diff(packed_pairs, prepend=-1) != 0] >> 32)


def max_over_covering_ngrams(ngram_values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the maximum over the n-grams covering each token, given values indexed by n-gram start position."""
    max_values = ngram_values.copy()
    for offset in range(1, ngram_size):
        np.maximum(max_values[offset:], ngram_values[:-offset], out=max_values[offset:])
    return max_values


def hash_token_ngrams(token_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a 64-bit hash of the n-gram starting at each token, so n-grams can be compared across streams."""
    padded = np.pad(token_hashes, (0, ngram_size))
    hashes = np.zeros(len(token_hashes), np.uint64)
    for offset in range(ngram_size):
        hashes ^= padded[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def anchor_length(ngram_size: int) -> int:
    """Return an anchor length for which every n-gram is guaranteed to contain an anchor.

    That anchor extends from the n-gram's minimum token hash towards its farther end.
    """
    return ngram_size // 2 + 1


def is_anchor_start(token_hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of anchor starts. An anchor is a window of `length` tokens with its minimum hash at either end.

    This depends only on the window's contents, so streams that share an n-gram share all the anchors within it.
    """
    padded = np.pad(token_hashes, (0, length))
    shifted_hashes = [
        padded[offset : offset + len(token_hashes)] for offset in range(length)
    ]
    return np.minimum(shifted_hashes[0], shifted_hashes[-1]) == reduce(
        np.minimum, shifted_hashes
    )
