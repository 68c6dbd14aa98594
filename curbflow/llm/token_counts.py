"""Count tokens per document section or field, tokenizing the full text once.

Tokenizing each section separately would miscount, because tokens can span section boundaries. Instead, each token
is mapped to its character span and joined with the section spans. A token that overlaps several sections is
assigned to one of them by an attribution rule, so the section counts always sum to the document total.
"""

import base64
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    lit,
    octet_length,
    split,
    struct,
    transform,
)

from curbflow.functions.columns import ColumnOrName
from curbflow.llm.batches import (
    expand_ranges,
    flatten,
    offsets,
    segment_ids,
    slice_texts,
)
from curbflow.llm.corpus import text_of

# Pre-tokenization regex for byte-level BPE. Whitespace is consumed in blocks, which yields the same matches
# but avoids a regex stack overflow on runs of millions of whitespace characters.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?>\s{256})*\s+(?!\S)|\s+"

# Each rule scores a token's candidate sections by overlap or index. The highest score wins; ties go to the first.
ATTRIBUTION_RULES: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "largest_overlap": lambda overlap, section_idx: overlap,
    "first": lambda overlap, section_idx: -section_idx,
    "last": lambda overlap, section_idx: section_idx,
}

_SECTIONS_SCHEMA = "array<struct<name: string, length: bigint>>"
_COUNTS_SCHEMA = "section int, name string, start bigint, end bigint, n_tokens bigint, n_crossing bigint, doc_tokens bigint"


@dataclass(frozen=True)
class ByteRanks:
    """A byte-level BPE vocabulary: merge ranks keyed by token bytes, and the pre-tokenization regex."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteRanks":
        """Load a tiktoken rank file on the driver. Executors do not need access to the file."""
        with open(path, "rb") as file:
            lines = [line.rsplit(b" ", 1) for line in file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def line_sections(text: ColumnOrName = "text") -> Column:
    """Return one section per line of text, including its trailing newline."""
    return transform(
        split(text_of(text), "\n"),
        lambda line: _section_struct("line", F.length(line) + 1),
    )


def concat_fields_with_sections(
    field_names: Sequence[str], separator: str = "\n\n"
) -> tuple[Column, Column]:
    """Return the concatenated fields and one section per field, including its trailing separator."""
    sections = (
        _section_struct(name, F.length(text_of(name)) + len(separator))
        for name in field_names
    )
    return concat_ws(separator, *map(text_of, field_names)), array(*sections)


def count_tokens(
    docs: DataFrame,
    vocabulary: ByteRanks,
    text: ColumnOrName = "text",
    sections: Column | None = None,
    rule: str = "largest_overlap",
) -> DataFrame:
    """Count tokens per section of each row in `docs`. `sections` holds names and lengths, and defaults to lines.

    Returns one row per section with `doc_id`, the `section` index, `name`, `start` and `end` in code points,
    `n_tokens`, `n_crossing` (how many of those tokens overlap another section) and the document total `doc_tokens`.
    `rule` is a key of `ATTRIBUTION_RULES`; ties in overlap go to the earlier section.

    Sections are clipped to the text, and any remaining text forms an extra section with a null name. Null or
    negative lengths are treated as zero, and empty sections get no tokens. Null text is treated as empty and
    yields a row with zero tokens. Text is never truncated. Null IDs and duplicate rows are preserved, and empty
    input produces empty output. Other columns are ignored.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    declared = coalesce(
        (line_sections(text) if sections is None else sections).cast(_SECTIONS_SCHEMA),
        array(),
    )
    remainder = array(_section_struct(None, octet_length(text_of(text))))
    prepared = docs.select(
        "doc_id",
        text_of(text).alias("text"),
        concat(declared, remainder).alias("sections"),
    )
    id_type = docs.select("doc_id").schema[0].dataType.simpleString()
    return prepared.mapInArrow(
        partial(_count_partition, vocabulary, rule),
        f"doc_id {id_type}, {_COUNTS_SCHEMA}",
    )


def assign_tokens_to_sections(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section index and whether it spans multiple sections, as delimited by `bounds`."""
    first, last = (
        np.searchsorted(bounds, positions, side="right") - 1
        for positions in (starts, ends - 1)
    )
    is_crossing = first != last
    token_idx, section_idx = expand_ranges(first[is_crossing], last[is_crossing] + 1)
    start = starts[is_crossing][token_idx]
    end = ends[is_crossing][token_idx]
    overlap = np.minimum(end, bounds[section_idx + 1]) - np.maximum(
        start, bounds[section_idx]
    )
    priority_order = np.lexsort(
        [-ATTRIBUTION_RULES[rule](overlap, section_idx), token_idx]
    )
    first[is_crossing] = section_idx[priority_order][np.diff(token_idx, prepend=-1) > 0]
    return first, is_crossing


def _section_struct(name: str | None, length: Column) -> Column:
    return struct(
        lit(name).cast("string").alias("name"), length.cast("bigint").alias("length")
    )


def _count_partition(
    vocabulary: ByteRanks, rule: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoding = None
    for batch in batches:
        encoding = encoding or _OffsetEncoding(vocabulary)
        for row_slice in slice_texts(batch["text"]):
            yield _count_sections(batch[row_slice], encoding, rule)


class _OffsetEncoding:
    def __init__(self, vocabulary: ByteRanks):
        ranks = vocabulary.ranks
        self._encoding = tiktoken.Encoding(
            "own", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.bincount(
            list(ranks.values()), list(map(len, ranks))
        ).astype(np.int64)

    def spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's code point span in the concatenated texts. Several tokens may share a character."""
        token_ids = np.concatenate(
            [
                self._encoding.encode_to_numpy(text, disallowed_special=())
                for text in texts
            ]
        )
        byte_offsets = offsets(self._token_bytes[token_ids])
        cumulative_chars = np.cumsum(
            np.frombuffer("".join(texts).encode(), np.uint8) & 0xC0 != 0x80
        )
        return (
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
        )


def _count_sections(
    docs: pa.RecordBatch, encoding: _OffsetEncoding, rule: str
) -> pa.RecordBatch:
    text_offsets = offsets(pc.utf8_length(docs["text"]).to_numpy())
    sections, list_offsets = flatten(docs["sections"])
    names, lengths = sections.flatten()
    doc_idx = segment_ids(list_offsets)
    n_chars = np.diff(text_offsets)
    char_offsets = offsets(
        np.clip(lengths.fill_null(0).to_numpy(), 0, n_chars[doc_idx])
    )
    start, end = (
        np.minimum(pos - char_offsets[list_offsets[doc_idx]], n_chars[doc_idx])
        for pos in (char_offsets[:-1], char_offsets[1:])
    )

    bounds = np.append(text_offsets[doc_idx] + start, text_offsets[-1])
    token_sections, is_crossing = assign_tokens_to_sections(
        *encoding.spans(docs["text"].to_pylist()), bounds, rule
    )
    n_tokens = np.bincount(token_sections, minlength=len(doc_idx))
    section_idx = np.arange(len(doc_idx)) - list_offsets[doc_idx]
    counts = {
        "doc_id": docs["doc_id"].take(doc_idx),
        "section": section_idx.astype(np.int32),
        "name": names,
        "start": start,
        "end": end,
        "n_tokens": n_tokens,
        "n_crossing": np.bincount(token_sections[is_crossing], minlength=len(doc_idx)),
        "doc_tokens": np.add.reduceat(n_tokens, list_offsets[:-1])[doc_idx],
    }
    is_unused_remainder = (
        (section_idx == np.diff(list_offsets)[doc_idx] - 1)
        & (start == end)
        & (section_idx > 0)
    )
    return pa.record_batch(counts).filter(~is_unused_remainder)
