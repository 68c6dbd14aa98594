"""Arrow helpers for executor-side text processing, in batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator
from itertools import filterfalse, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from curbflow.functions.columns import ColumnOrName
from curbflow.llm.corpus import text_of

MAX_SLICE_BYTES = 2 * 2**20

# Measured in key characters plus a per-entry overhead; holds about 400,000 typical words.
CACHE_CAPACITY = 16 * 2**20
_CACHE_ENTRY_OVERHEAD = 32
_KEY_BATCH_SIZE = 4096

_NON_WORD_PATTERN = r"[^\pL\pM\pN]+"
_HAN_KANA_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}]"

TextFunction = Callable[[pa.StringArray], pa.Array]


def map_texts(
    text: ColumnOrName, return_type: str, build_transform: Callable[[], TextFunction]
) -> Column:
    """Map each text to one value with an Arrow UDF. `build_transform` is called once per non-empty task."""

    @arrow_udf(return_type)
    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for texts in batches:
            transform = transform or build_transform()
            yield from (transform(texts[row_slice]) for row_slice in slice_texts(texts))
        # The worker outlives the task, so release memory that later stages need.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so that Catalyst does not inline it into every filter on its result.
    return transform_batches.asNondeterministic()(text_of(text))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size, excluding each slice's last row, is below `limit`."""
    starts = np.flatnonzero(np.diff(offsets(sizes)[:-1] // limit, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def slice_texts(texts: pa.StringArray) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), MAX_SLICE_BYTES)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of every element, given the segment offsets in `bounds`."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges into parallel arrays of range indices and values."""
    bounds = offsets(ends - starts)
    range_ids = segment_ids(bounds)
    return range_ids, np.arange(len(range_ids)) + (starts - bounds[:-1])[range_ids]


def to_list_array(bounds: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and per-list offsets. Null lists are treated as empty."""
    return lists.flatten(), offsets(lists.value_lengths().fill_null(0).to_numpy())


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened words and per-text offsets."""
    tokens, bounds = flatten(pc.ascii_split_whitespace(texts))
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return (
        (tokens, bounds)
        if is_word.all()
        else (tokens.filter(is_word), offsets(is_word)[bounds])
    )


def dictionary_encode_words(
    texts: pa.StringArray,
) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Dictionary-encode the output of `split_words`, returning the dictionary, indices and per-text offsets."""
    words, bounds = split_words(texts)
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), bounds


def expand_codes(
    codes: np.ndarray, bounds: np.ndarray, replacements: pa.ListArray
) -> tuple[pa.Array, np.ndarray]:
    """Replace each code with its list in `replacements`, returning the flattened values and updated offsets."""
    values, replacement_bounds = flatten(replacements.take(codes))
    return values, replacement_bounds[bounds]


def dictionary_encode_normalized_words(
    texts: pa.StringArray,
) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Like `dictionary_encode_words`, for lowercased alphanumeric words. Each Han or Kana character is its own word."""
    raw_words, raw_codes, bounds = dictionary_encode_words(texts)
    normalized = pc.utf8_trim(pc.utf8_lower(raw_words), ".,")
    needs_split = pc.match_substring_regex(
        normalized, rf"{_NON_WORD_PATTERN}|{_HAN_KANA_PATTERN}"
    )
    segmented = pc.replace_substring_regex(
        normalized.filter(needs_split), _NON_WORD_PATTERN, " "
    )
    segmented = pc.replace_substring_regex(segmented, _HAN_KANA_PATTERN, r" \0 ")
    words, codes, raw_word_bounds = dictionary_encode_words(
        pc.replace_with_mask(normalized, needs_split, segmented)
    )
    codes, bounds = expand_codes(
        raw_codes, bounds, to_list_array(raw_word_bounds, pa.array(codes))
    )
    return words, codes.to_numpy(), bounds


class BatchCache:
    """Per-key cache for the results of a batch function. The cache is cleared once it exceeds its capacity."""

    def __init__(
        self, compute: Callable[[list], Iterable], capacity: int = CACHE_CAPACITY
    ):
        self._compute, self._capacity = compute, capacity
        self._known, self._weight = {}, 0

    def __call__(self, keys: list) -> list:
        """Return the values for distinct str or bytes keys. Cache misses are sorted so that similar keys are batched together."""
        if self._weight > self._capacity:
            self._known, self._weight = {}, 0
        missing_keys = sorted(filterfalse(self._known.__contains__, keys))
        for start in range(0, len(missing_keys), _KEY_BATCH_SIZE):
            key_batch = missing_keys[start : start + _KEY_BATCH_SIZE]
            self._known.update(zip(key_batch, self._compute(key_batch)))
        self._weight += sum(map(len, missing_keys)) + _CACHE_ENTRY_OVERHEAD * len(
            missing_keys
        )
        return list(map(self._known.__getitem__, keys))
