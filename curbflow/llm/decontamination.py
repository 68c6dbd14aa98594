"""Find documents that contain a benchmark item, verbatim or with a few words substituted, inserted or deleted.

Words are lowercased runs of letters and digits, so matching ignores case, punctuation and spacing. Every
item-sized window of a document is looked up in the `cgk` index, and each candidate is verified by exact edit
distance. The index is shipped to the executors, so documents are read once and never shuffled. A benchmark that
exceeds the size limit for one index is searched in blocks, with one pass per block.

The random walks over a long item and its edited copy diverge too much to share a signature. Long items are
therefore indexed in segments, at least one of which has no more than its proportional share of the edits.
Verification still uses the full item.

Items too short for a window use exact substring matching. So do items that start or end in a script without
spaces, such as Thai, where a copy may have no word boundary separating it from the surrounding text.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, inline, octet_length, xxhash64

from curbflow.llm.batches import (
    to_list_array,
    map_texts,
    dictionary_encode_normalized_words,
)
from curbflow.llm.cgk import OOV_WORD_ID, WindowIndex, hash_ngrams
from curbflow.llm.corpus import text_of
from curbflow.llm.phrases import PhraseIndex
from curbflow.operators.ordered import OrderedGroups, sum_before
from curbflow.scratch import RollingMaterializer, materialize

# Items whose lengths are within this factor share a bucket, whose window size is the shortest item's length.
_WINDOW_GROWTH_FACTOR = 1.2
_MAX_WINDOW_WORDS = 64
_PIECE_WORDS = 24
_ITEM_OVERHEAD_BYTES = 128
_UNSPACED_SCRIPT_PATTERN = regex.compile(
    r"[\p{Line_Break=Complex_Context}\p{Balinese}\p{Javanese}\p{Yi}]"
)


@dataclass(frozen=True)
class Settings:
    """Matching thresholds and the index size limit.

    The maximum edit distance is `max_edit_share` times the item's word count, rounded down.
    Exact copies are always found; copies at the maximum distance are found with probability `target_recall`.
    Items shorter than `min_words` words (at least three) must match exactly. If their words also total fewer than
    `min_chars` characters, they are skipped, since they can occur by chance and are not evidence of a leak.
    Each index holds up to `block_bytes` of items, plus one additional item.
    """

    max_edit_share: float = 0.2
    target_recall: float = 0.99
    min_words: int = 5
    block_bytes: int = 8 * 2**20
    min_chars: int = 20


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return one row per row of `docs` (`doc_id`, `text`) and `benchmark` item (`item_id`, `text`) it contains.

    The result has `doc_id`, `item_id`, the item's `n_words`, and `edits`, the minimum word-level edit distance to
    any span of the document. Null and blank texts on either side never match. Null ids are preserved.
    Duplicate documents produce duplicate rows, while duplicate items and repeated matches count once. Documents
    and items are never truncated, and the result is empty if either input is empty. Other columns are ignored.
    """
    block_results = []
    for matches, is_last in _iter_block_matches(benchmark, settings):
        leaks = docs.select("doc_id", matches.alias("matches")).select(
            "doc_id", inline("matches")
        )
        block_results.append(leaks if is_last else materialize(leaks))
    return reduce(DataFrame.union, block_results)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Drop the rows in which `find_leaks` finds a benchmark item, preserving all columns."""
    materializer = RollingMaterializer()
    for matches, is_last in _iter_block_matches(benchmark, settings):
        clean_docs = docs.filter(F.size(matches) == 0)
        docs = clean_docs if is_last else materializer.store(clean_docs)
    return docs


@dataclass(frozen=True)
class BenchmarkIndex:
    """Benchmark item ids, their words encoded with `vocabulary`, their edit limits, and one index per window size.

    `phrases` indexes the items that use exact substring matching, or is None if there are none.
    """

    item_ids: pa.Array
    vocabulary: pa.StringArray
    items: list[np.ndarray]
    allowed_edits: np.ndarray
    by_size: list[WindowIndex]
    phrases: PhraseIndex | None

    @classmethod
    def build(
        cls, item_ids: pa.Array, texts: pa.StringArray, settings: Settings
    ) -> "BenchmarkIndex":
        vocabulary, codes, bounds = dictionary_encode_normalized_words(texts)
        items = [codes[start:end] + OOV_WORD_ID + 1 for start, end in pairwise(bounds)]
        lengths = np.diff(bounds)
        allowed_edits = np.floor(lengths * settings.max_edit_share + 1e-9).astype(
            np.int64
        )
        n_segments = np.where(
            lengths > _MAX_WINDOW_WORDS, -(-lengths // _PIECE_WORDS), 1
        )
        sizes = lengths // n_segments
        segment_edits = allowed_edits // n_segments
        indexes = []
        pending = lengths >= max(settings.min_words, 3)
        phrases = _build_phrase_index(
            _decode_texts(vocabulary, codes, bounds), pending, settings
        )
        while pending.any():
            size = sizes[pending].min()
            bucket = np.flatnonzero(
                pending & (sizes <= size * _WINDOW_GROWTH_FACTOR)
            ).astype(np.int32)
            segments = (
                seg
                for item in bucket
                for seg in np.array_split(items[item], n_segments[item])
            )
            item_indices = np.repeat(bucket, n_segments[bucket])
            windows = np.array([seg[:size] for seg in segments])
            indexes.append(
                WindowIndex.build(
                    item_indices,
                    windows,
                    segment_edits[item_indices],
                    settings.target_recall,
                )
            )
            pending[bucket] = False
        return cls(item_ids, vocabulary, items, allowed_edits, indexes, phrases)

    def matches(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the benchmark items found in each text."""
        batch_vocab, codes, bounds = dictionary_encode_normalized_words(texts)
        words = (
            pc.index_in(batch_vocab, self.vocabulary).fill_null(-1).to_numpy()
            + OOV_WORD_ID
            + 1
        )[codes]
        min_edits = {}
        for (text, item), starts in sorted(self._candidates(words, bounds).items()):
            pattern, margin = self.items[item], 2 * len(self.items[item])
            if (
                bounds[text + 1] - bounds[text]
                < len(pattern) - self.allowed_edits[item]
            ):
                continue
            edits = min(
                substring_edit_distance(
                    pattern,
                    words[
                        max(first - margin, bounds[text]) : min(
                            last + margin, bounds[text + 1]
                        )
                    ],
                )
                for first, last in _cluster_starts(starts, gap=2 * margin)
            )
            if edits <= self.allowed_edits[item]:
                min_edits[text, item] = edits
        if self.phrases:
            padded_texts = [
                f" {text} ".encode()
                for text in _decode_texts(batch_vocab, codes, bounds)
            ]
            min_edits |= dict.fromkeys(self.phrases.search(padded_texts), 0)
        verified = [
            (text, item, len(self.items[item]), edits)
            for (text, item), edits in sorted(min_edits.items())
        ]
        text, item, n_words, edits = np.array(verified, np.int32).reshape(-1, 4).T
        leaks = pa.StructArray.from_arrays(
            [self.item_ids.take(item), n_words, edits], ["item_id", "n_words", "edits"]
        )
        return to_list_array(np.searchsorted(text, np.arange(len(bounds))), leaks)

    def _candidates(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> dict[tuple[int, int], list[int]]:
        """Group candidate window starts by (text, item). A window is assigned to the text containing its midpoint."""
        candidates = defaultdict(list)
        padded = np.pad(
            words,
            (0, max([3, *(index.size for index in self.by_size)])),
            constant_values=OOV_WORD_ID,
        )
        ngrams = hash_ngrams(padded)
        for index in self.by_size:
            starts, items = index.search(padded, ngrams).T
            texts = np.searchsorted(
                bounds[1:-1], starts + index.size // 2, side="right"
            )
            for text, item, start in zip(
                texts.tolist(), items.tolist(), starts.tolist()
            ):
                candidates[text, item].append(start)
        return candidates


def substring_edit_distance(pattern: np.ndarray, words: np.ndarray) -> int:
    """Return the minimum edit distance from `pattern` to any span of `words`, using row-wise dynamic programming.

    Each cell stores its distance minus its column index, so consecutive insertions reduce to a running minimum.
    """
    columns = np.arange(len(words) + 1)
    row = -columns
    for row_idx, word in enumerate(pattern.tolist(), 1):
        row[1:] = np.minimum(row[:-1] - (words == word), row[1:] + 1)
        row[0] = row_idx
        np.minimum.accumulate(row, out=row)
    return int((row + columns).min())


def _decode_texts(
    vocabulary: pa.StringArray, codes: np.ndarray, bounds: np.ndarray
) -> list[str]:
    return pc.binary_join(
        to_list_array(bounds, vocabulary.take(codes)), " "
    ).to_pylist()


def _build_phrase_index(
    items: list[str], has_window: np.ndarray, settings: Settings
) -> PhraseIndex | None:
    """Build the exact-match index. Phrases must start and end on word boundaries, except in scripts without spaces."""
    phrases = {}
    for item_idx, item in enumerate(items):
        if item and len(item) - item.count(" ") >= settings.min_chars:
            prefix, suffix = (
                "" if _UNSPACED_SCRIPT_PATTERN.match(char) else " "
                for char in (item[0], item[-1])
            )
            if not (has_window[item_idx] and prefix and suffix):
                phrases[item_idx] = f"{prefix}{item}{suffix}".encode()
    return PhraseIndex(phrases) if phrases else None


def _cluster_starts(starts: list[int], gap: int) -> Iterator[tuple[int, int]]:
    """Split sorted start offsets at gaps larger than `gap`, and yield each cluster's first and last offset."""
    first = starts[0]
    for start, next_start in pairwise(starts):
        if next_start - start > gap:
            yield first, start
            first = next_start
    yield first, starts[-1]


def _iter_block_matches(
    benchmark: DataFrame, settings: Settings
) -> Iterator[tuple[Column, bool]]:
    """For each benchmark block, yield a column of the matches in `text` and whether it is the last block."""
    items = benchmark.select("item_id", text_of().alias("text")).distinct()
    packing_cols = {
        "order": xxhash64("item_id", "text"),
        "bytes": octet_length("text") + _ITEM_OVERHEAD_BYTES,
    }
    items = materialize(items.withColumns(packing_cols))
    n_blocks = ceil((items.agg(F.sum("bytes")).first()[0] or 1) / settings.block_bytes)
    blocks = [items]
    if n_blocks > 1:
        indexed = materialize(
            OrderedGroups(items, [], ["order"]).annotate(before=sum_before("bytes"))
        )
        blocks = [
            indexed.filter(floor(col("before") / settings.block_bytes) == block)
            for block in range(n_blocks)
        ]

    return_type = f"array<struct<item_id: {items.schema['item_id'].dataType.simpleString()}, n_words: int, edits: int>>"
    for block in blocks:
        table = block.toArrow().sort_by("order")
        index = BenchmarkIndex.build(
            table["item_id"].combine_chunks(), table["text"].combine_chunks(), settings
        )
        yield map_texts(
            "text", return_type, lambda index=index: index.matches
        ), block is blocks[-1]
