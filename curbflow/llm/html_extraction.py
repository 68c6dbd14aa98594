"""Extract the main text of web pages by removing the token n-grams that repeat across a host's pages.

Pages are split into blocks map-side, so only visible text is shuffled. The token streams of a host's pages are then
concatenated, and a suffix array finds every long n-gram shared by distinct pages. A block is boilerplate if it is
covered by n-grams found on most pages, or if its layout slot holds mostly repeated text (e.g. rotating adverts).
The article is the container of the slot with the most unique text, so a passage quoted by a few articles is
preserved.

Repetition cannot detect non-content that occurs only once, such as reader comments or the menu of a single-page
host, so blocks that the markup identifies as page chrome (`FURNITURE`) are removed as well.

Large hosts are partitioned into shards of bounded size without affecting the results: page counts of potentially
shared n-grams are aggregated across shards by 64-bit hash, followed by the word counts and weights of each slot.
Pages with the same text outside their page chrome are duplicates of one version and go to the same shard. A version
with too many duplicates gets a dedicated shard, salted into pieces. Each count is therefore the maximum over a
shard's pieces, summed over all shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    row_number,
    when,
    xxhash64,
)

from curbflow.llm import shard_counts
from curbflow.llm.batches import (
    to_list_array,
    dictionary_encode_words,
    flatten,
    map_texts,
    offsets,
    segment_ids,
    slice_texts,
)
from curbflow.llm.corpus import text_of
from curbflow.llm.html_blocks import (
    SEMANTIC_CONTENT_MASK,
    FURNITURE,
    HEADLINE,
    IN_ARTICLE,
    IN_CELL,
    Block,
    text_blocks,
)
from curbflow.llm.shard_counts import KEY_SCHEMA, SHARD_KEYS, PACKET_SCHEMA
from curbflow.llm.suffix_array import (
    anchor_length,
    is_anchor_start,
    count_distinct_pages,
    max_over_covering_ngrams,
    max_page_frequency,
    hash_token_ngrams,
)
from curbflow.scratch import materialize

_REPEAT_WEIGHT, _HEADLINE_WEIGHT = 0.01, 6

# Weights are summed as fixed-point integers so that ties do not depend on page order.
_WEIGHT_UNIT = 1e-6

# Every shard sends a packet to every bucket of its host. To limit this fan-out, buckets beyond the first few are only
# added per fixed multiple of `shard_bytes` of HTML, which still bounds the bucket size.
_FIRST_BUCKETS, _FULL_SHARDS_PER_BUCKET = 16, 3

_HOST_PATTERN = r"^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)"
_LAYOUT_FIELDS = {
    "slot": pa.int64(),
    "scope": pa.int32(),
    "joint": pa.int32(),
    "flags": pa.int8(),
}
_LAYOUT_SCHEMA = "version bigint, slot array<bigint>, scope array<int>, joint array<int>, flags array<tinyint>"
_COVERAGE_SCHEMA = "words array<int>, repeated array<int>, is_everywhere array<boolean>"


@dataclass(frozen=True)
class Settings:
    """Boilerplate detection thresholds and shard size limits.

    `min_run` is the minimum n-gram length in tokens, counting words and block start/end markers.
    A template must appear on at least `min_pages` pages and cover `template_share` of the pages or of a slot's words.
    Each shard is limited to roughly `shard_pages` pages and `shard_bytes` of HTML.
    """

    min_run: int = 8
    min_pages: int = 4
    template_share: float = 0.8
    shard_pages: int = 256
    shard_bytes: int = 16 * 2**20
    trust_markup: bool = True


def extract_main_text(pages: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return `page_id`, `url`, the main `text` and `n_chars` for each row of `pages` (`page_id`, `url`, `html`).

    `repeated_chars` counts the visible characters removed as boilerplate, and `other_chars` those removed otherwise.
    Null or empty pages yield empty text. Duplicate pages are counted once but all are returned, as are duplicate rows
    and null ids. Pages without a host are treated as a single host. Ties between slots go to the one that appears
    first on the page. Pages are never truncated, and empty input yields empty output. Other columns are ignored.
    """
    host = lower(regexp_extract(text_of("url"), _HOST_PATTERN, 1)).alias("host")
    pages = pages.select("page_id", "url", host, text_of("html").alias("html"))
    id_schema = pages.select("page_id", "url").schema.toNullable().toDDL()
    split_pages = partial(_split_into_blocks, settings=settings)
    blocks = pages.mapInArrow(
        split_pages, f"{id_schema}, host string, text binary, {_LAYOUT_SCHEMA}"
    )
    shards = _shard_pages(blocks, _compute_version_stats(pages, settings), settings)
    outlines = _build_outlines(shards, settings)

    def classify_blocks(outline: pa.Table, slots: pa.Table) -> pa.Table:
        return _Outline(outline, settings).verdicts(slots)

    verdicts = outlines.cogroup(_score_slots(outlines, settings)).applyInArrow(
        classify_blocks,
        f"{KEY_SCHEMA}, content bigint, is_boilerplate array<boolean>, is_kept array<boolean>",
    )
    return (
        shards.cogroup(verdicts.groupBy(*SHARD_KEYS))
        .applyInArrow(
            _assemble_main_texts,
            f"{id_schema}, text string, repeated_chars bigint, other_chars bigint",
        )
        .selectExpr(
            "page_id",
            "url",
            "text",
            "bigint(length(text)) AS n_chars",
            "repeated_chars",
            "other_chars",
        )
    )


def _compute_version_stats(pages: DataFrame, settings: Settings) -> DataFrame:
    """Compute `copies`, total `bytes` and `load` (the size in shards) per `host` and `version`.

    This parses the pages an extra time to avoid materializing their text.
    """

    def compute_versions(html: pa.StringArray) -> pa.Array:
        return pa.array(
            [_version(text_blocks(page), settings) for page in html.to_pylist()],
            pa.int64(),
        )

    version = map_texts("html", "bigint", lambda: compute_versions).alias("version")
    sizes = pages.select("host", version, octet_length("html").alias("bytes"))
    load = greatest(
        count("*") / settings.shard_pages, F.sum("bytes") / settings.shard_bytes
    )
    aggregations = (
        count("*").alias("copies"),
        F.sum("bytes").alias("bytes"),
        load.alias("load"),
    )
    return materialize(sizes.groupBy("host", "version").agg(*aggregations))


def _shard_pages(
    blocks: DataFrame, version_stats: DataFrame, settings: Settings
) -> GroupedData:
    """Group pages by shard and piece. Pages of sharded hosts also carry `n_versions`, `host_bytes` and `buckets`."""
    is_skewed = (col("load") > 1) & (col("copies") > 1)
    buckets_by_size = F.sum("bytes") / (_FULL_SHARDS_PER_BUCKET * settings.shard_bytes)
    host_stats = version_stats.groupBy("host").agg(
        count("*").alias("n_versions"),
        F.sum("bytes").alias("host_bytes"),
        ceil(
            greatest(least(F.sum("load"), lit(_FIRST_BUCKETS)), buckets_by_size)
        ).alias("buckets"),
        ceil(F.sum(when(~is_skewed, col("load")))).alias("shards"),
    )
    # Materialize so that Spark has size statistics: it can broadcast a small table or split skewed keys in a larger join.
    large_hosts = materialize(host_stats.filter("buckets > 1"))
    skewed_versions = materialize(
        version_stats.filter(is_skewed).select(
            "host", "version", ceil("load").alias("pieces")
        )
    )
    shared_shard = pmod("version", coalesce("shards", lit(1)))
    shard_columns = {
        "shard": when(col("pieces").isNull(), shared_shard).otherwise(col("version")),
        "piece": pmod(
            xxhash64("page_id", "url", "content"), coalesce("pieces", lit(1))
        ),
    }
    return (
        blocks.withColumn("content", xxhash64("text", *_LAYOUT_FIELDS))
        .join(large_hosts, "host", "left")
        .join(skewed_versions, ["host", "version"], "left")
        .withColumns(shard_columns)
        .drop("shards", "pieces")
        .groupBy(*SHARD_KEYS)
    )


def _build_outlines(shards: GroupedData, settings: Settings) -> GroupedData:
    """Build page outlines: the layout without text, plus each block's coverage by n-grams from the host's other pages.

    Shuffling every n-gram hash would cost far more than shuffling the text. Each shard therefore first sends truncated
    hashes of its anchors, short phrases chosen so that every n-gram contains one. An n-gram with an anchor unique to
    one shard cannot occur in any other, so only the remaining n-grams are sent. Collisions between truncated hashes
    cause extra n-grams to be sent but do not affect the counts.
    """

    def emit_anchor_packets(pages: pa.Table) -> pa.Table:
        return (
            _TokenStream(pages, settings).anchor_packets()
            if pages["host_bytes"][0].is_valid
            else pa.table({})
        )

    def emit_ngram_packets(pages: pa.Table, anchor_totals: pa.Table) -> pa.Table:
        return (
            _TokenStream(pages, settings).run_packets(anchor_totals)
            if len(anchor_totals)
            else pa.table({})
        )

    def build_outline(pages: pa.Table, totals: pa.Table) -> pa.Table:
        is_ngram = totals["of_runs"]
        return _TokenStream(pages, settings).outline(
            totals.filter(pc.invert(is_ngram)), totals.filter(is_ngram)
        )

    anchors = shard_counts.aggregate_packets(
        shards.applyInArrow(emit_anchor_packets, PACKET_SCHEMA)
    )
    ngrams = shard_counts.aggregate_packets(
        shards.cogroup(anchors.groupBy(*SHARD_KEYS)).applyInArrow(
            emit_ngram_packets, PACKET_SCHEMA
        )
    )
    totals = (
        anchors.withColumn("of_runs", lit(False))
        .union(ngrams.withColumn("of_runs", lit(True)))
        .groupBy(*SHARD_KEYS)
    )
    schema = f"{KEY_SCHEMA}, content bigint, {_LAYOUT_SCHEMA}, {_COVERAGE_SCHEMA}"
    return (
        shards.cogroup(totals).applyInArrow(build_outline, schema).groupBy(*SHARD_KEYS)
    )


def _score_slots(outlines: GroupedData, settings: Settings) -> GroupedData:
    """Compute `is_template`, `spares_articles` and `weight` for each shard's slots from host-level totals."""

    def compute_counts(outline: pa.Table) -> pa.Table:
        return _Outline(outline, settings).slot_counts()

    def compute_weights(outline: pa.Table, slots: pa.Table) -> pa.Table:
        return _Outline(outline, settings).slot_weights(slots)

    count_columns = ["pages", "words", "repeated", "declared", "declared_everywhere"]
    schema = ", ".join(f"{name} bigint" for name in ["slot", *count_columns])
    slots = _with_host_totals(
        outlines.applyInArrow(compute_counts, f"{KEY_SCHEMA}, {schema}"), count_columns
    )
    is_mostly_repeated = col("repeated") >= settings.template_share * col("words")
    slots = slots.withColumn(
        "is_template", is_mostly_repeated & (col("pages") >= settings.min_pages)
    )

    # If most of the text marked up as articles is repeated, the articles are near-duplicates rather than a template.
    removed_words = when(col("is_template"), col("declared")).otherwise(
        col("declared_everywhere")
    )
    preserve_articles = (2 * F.sum(removed_words) > F.sum("declared")).alias(
        "spares_articles"
    )
    host_flags = slots.filter("is_first").groupBy("host").agg(preserve_articles)
    slot_flags = (
        slots.select(*SHARD_KEYS, "slot", "is_template")
        .join(host_flags, "host")
        .groupBy(*SHARD_KEYS)
    )

    schema = f"{KEY_SCHEMA}, slot bigint, weight bigint, is_template boolean, spares_articles boolean"
    return _with_host_totals(
        outlines.cogroup(slot_flags).applyInArrow(compute_weights, schema), ["weight"]
    ).groupBy(*SHARD_KEYS)


def _with_host_totals(slots: DataFrame, columns: list[str]) -> DataFrame:
    """Replace the per-piece slot counts in `columns` with host totals. `is_first` marks one row per host and slot."""
    host_window = Window.partitionBy("host", "slot")
    shard_window = Window.partitionBy("host", "slot", "shard")
    is_first_in_shard = row_number().over(shard_window.orderBy("piece")) == 1
    return (
        slots.withColumn(
            "is_first", row_number().over(host_window.orderBy("shard", "piece")) == 1
        )
        .withColumns(
            {
                name: when(is_first_in_shard, F.max(name).over(shard_window)).cast(
                    "decimal(20)"
                )
                for name in columns
            }
        )
        .withColumns(
            {name: F.sum(name).over(host_window).cast("double") for name in columns}
        )
    )


def _version(blocks: list[Block], settings: Settings) -> int:
    text = "\n".join(
        block.text
        for block in blocks
        if not (settings.trust_markup and block.flags & FURNITURE)
    )
    return xxhash.xxh64_intdigest(text.encode()) - 2**63


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], settings: Settings
) -> Iterator[pa.RecordBatch]:
    """Parse each page into blocks. The output `text` has one line per block and is compressed for the shuffle."""
    compress = zstandard.ZstdCompressor().compress
    for batch in batches:
        for rows in slice_texts(batch["html"]):
            pages, output = list(
                map(text_blocks, batch["html"][rows].to_pylist())
            ), batch[rows].drop_columns("html")
            texts = [
                compress("\n".join(block.text for block in blocks).encode())
                for blocks in pages
            ]
            output = output.append_column("text", pa.array(texts, pa.binary()))
            output = output.append_column(
                "version",
                pa.array([_version(blocks, settings) for blocks in pages], pa.int64()),
            )
            for name, dtype in _LAYOUT_FIELDS.items():
                values = [
                    [getattr(block, name) for block in blocks] for blocks in pages
                ]
                output = output.append_column(name, pa.array(values, pa.list_(dtype)))
            yield output


def _block_texts(pages: pa.Table) -> tuple[pa.StringArray, np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    texts = pa.array(
        [decompress(text) or None for text in pages["text"].to_pylist()], pa.string()
    )
    return flatten(pc.split_pattern(texts, "\n"))


def _flatten_block_columns(pages: pa.Table, *names: str) -> list[np.ndarray]:
    return [
        pages[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        for name in names
    ]


def _with_list_columns(
    pages: pa.Table, bounds: np.ndarray, **block_columns: np.ndarray
) -> pa.Table:
    for name, values in block_columns.items():
        pages = pages.append_column(name, to_list_array(bounds, pa.array(values)))
    return pages


def _with_shard_keys(table: pa.Table, pages: pa.Table) -> pa.Table:
    for name in SHARD_KEYS:
        table = table.append_column(name, pa.repeat(pages[name][0], len(table)))
    return table


def _assemble_main_texts(pages: pa.Table, verdicts: pa.Table) -> pa.Table:
    """Concatenate each page's retained blocks and count the removed characters.

    Sorting by `content` aligns the tables: both have one row per page, and equal `content` implies equal verdicts.
    """
    pages = pages.sort_by("content")
    texts, bounds = _block_texts(pages)
    is_boilerplate, is_kept = _flatten_block_columns(
        verdicts.sort_by("content"), "is_boilerplate", "is_kept"
    )
    main_texts = pc.binary_join(
        to_list_array(offsets(is_kept)[bounds], texts.filter(is_kept)), "\n"
    )
    n_chars = pc.utf8_length(texts).to_numpy()
    removal_masks = {
        "repeated_chars": is_boilerplate,
        "other_chars": ~is_boilerplate & ~is_kept,
    }
    result = pages.select(["page_id", "url"]).append_column("text", main_texts)
    for name, mask in removal_masks.items():
        result = result.append_column(name, [np.diff(offsets(n_chars * mask)[bounds])])
    return result


class _TokenStream:
    """A token stream over a subset of one host's pages. Each block's words are enclosed by two slot marker tokens."""

    def __init__(self, pages: pa.Table, settings: Settings):
        self._pages, self._settings = pages, settings
        texts, self._bounds = _block_texts(pages)
        self._vocabulary, self._words, self._word_bounds = dictionary_encode_words(
            texts
        )
        (slot,), page_idx, n_words = (
            _flatten_block_columns(pages, "slot"),
            segment_ids(self._bounds),
            np.diff(self._word_bounds),
        )
        is_last_block = np.diff(page_idx, append=-1) != 0
        bounds = offsets(n_words + 2 + is_last_block)
        block_idx = segment_ids(bounds)
        self._ends = bounds[1:][is_last_block] - 1
        self._word_places = np.arange(len(self._words)) + np.repeat(
            bounds[:-1] + 1 - self._word_bounds[:-1], n_words
        )
        self._tokens = (
            len(self._words) + np.unique(slot, return_inverse=True)[1][block_idx]
        )
        self._tokens[self._word_places] = self._words
        self._tokens[self._ends] = len(self._tokens) + page_idx[is_last_block]
        versions, version_idx = np.unique(
            pages["version"].to_numpy(), return_inverse=True
        )
        self._slot = slot[block_idx]
        self._version = version_idx[page_idx][block_idx]
        self._n_versions = pages["n_versions"][0].as_py() or len(versions)

    def anchor_packets(self) -> pa.Table:
        """Emit a count of 1 per distinct anchor, so that its total is the number of shards containing it."""
        _, hashes, _ = self._anchors()
        return self._packets(hashes, np.ones_like(hashes), self._anchor_bits)

    def run_packets(self, anchor_totals: pa.Table) -> pa.Table:
        """Emit the local distinct page count of each n-gram that `anchor_totals` shows may occur in another shard."""
        starts, hashes, ngram_idx = self._open_runs(anchor_totals)
        return self._packets(
            hashes, count_distinct_pages(ngram_idx, self._version[starts]), 64
        )

    def outline(self, anchor_totals: pa.Table, ngram_totals: pa.Table) -> pa.Table:
        """Return the page layout with per-block coverage.

        `words` is the word count, `repeated` counts the words in n-grams shared with another page, and
        `is_everywhere` marks blocks mostly covered by n-grams found on most pages.
        """
        settings = self._settings
        n_words = np.diff(self._word_bounds).astype(np.int32)
        page_frequency = self._pages_sharing(anchor_totals, ngram_totals)[
            self._word_places
        ]

        def count_covered(min_pages: float) -> np.ndarray:
            return np.diff(
                offsets(page_frequency >= min_pages)[self._word_bounds]
            ).astype(np.int32)

        n_sitewide_words = count_covered(
            max(settings.min_pages, settings.template_share * self._n_versions)
        )
        is_sitewide = n_sitewide_words >= settings.template_share * n_words
        layout = self._pages.select(
            [*SHARD_KEYS, "content", "version", *_LAYOUT_FIELDS]
        )
        return _with_list_columns(
            layout,
            self._bounds,
            words=n_words,
            repeated=count_covered(2),
            is_everywhere=is_sitewide,
        )

    def _pages_sharing(
        self, anchor_totals: pa.Table, ngram_totals: pa.Table
    ) -> np.ndarray:
        """Return, for each token, the highest host-level distinct page count of any n-gram covering it."""
        shard_frequency = max_page_frequency(
            self._tokens, self._version, self._settings.min_run
        )
        if not len(ngram_totals):
            return shard_frequency
        starts, _, ngram_idx = self._open_runs(anchor_totals)
        host_frequency = np.zeros_like(shard_frequency)
        host_frequency[starts] = shard_counts.decode_totals(ngram_totals)[ngram_idx]
        return np.maximum(
            shard_frequency,
            max_over_covering_ngrams(host_frequency, self._settings.min_run),
        )

    def _anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchors' start positions, their distinct truncated hashes, and each anchor's index into those."""
        length = anchor_length(self._settings.min_run)
        starts = np.flatnonzero(
            is_anchor_start(self._token_hashes, length) & (self._left_on_page >= length)
        )
        hashes = hash_token_ngrams(self._token_hashes, length)[starts] >> (
            64 - self._anchor_bits
        )
        return starts, *np.unique(hashes, return_inverse=True)

    def _open_runs(
        self, anchor_totals: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like `_anchors`, but with full hashes, for the n-grams whose anchors all occur in other shards too."""
        min_run = self._settings.min_run
        anchor_starts, _, anchor_idx = self._anchors()
        is_shard_local = np.zeros(len(self._tokens), bool)
        is_shard_local[anchor_starts] = (
            shard_counts.decode_totals(anchor_totals)[anchor_idx] == 1
        )
        prefix_sums = offsets(is_shard_local)
        starts = np.flatnonzero(self._left_on_page >= min_run)
        starts = starts[
            prefix_sums[starts]
            == prefix_sums[starts + (min_run - anchor_length(min_run) + 1)]
        ]
        return starts, *np.unique(
            hash_token_ngrams(self._token_hashes, min_run)[starts], return_inverse=True
        )

    def _packets(self, hashes: np.ndarray, counts: np.ndarray, bits: int) -> pa.Table:
        return _with_shard_keys(
            shard_counts.build_packets(
                hashes, counts, bits, self._pages["buckets"][0].as_py()
            ),
            self._pages,
        )

    @property
    def _anchor_bits(self) -> int:
        """The anchor hash width. Two to four hash values per byte of the host's HTML keep collisions rare."""
        return self._pages["host_bytes"][0].as_py().bit_length() + 1

    @cached_property
    def _token_hashes(self) -> np.ndarray:
        word_hashes = map(
            xxhash.xxh64_intdigest,
            self._vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False),
        )
        hashes = self._slot.astype(np.uint64)
        hashes[self._word_places] = np.fromiter(word_hashes, np.uint64)[self._words]
        return hashes

    @cached_property
    def _left_on_page(self) -> np.ndarray:
        return np.repeat(self._ends, np.diff(self._ends, prepend=-1)) - np.arange(
            len(self._tokens)
        )


class _Outline:
    """A columnar view of a subset of one host's pages, with one array element per block."""

    def __init__(self, pages: pa.Table, settings: Settings):
        self._pages = pages
        self._bounds = flatten(pages["slot"].combine_chunks())[1]
        slot, self._scope, self._joint, flags = _flatten_block_columns(
            pages, *_LAYOUT_FIELDS
        )
        self._n_words, self._repeated, self._is_everywhere = _flatten_block_columns(
            pages, "words", "repeated", "is_everywhere"
        )
        self._slots, self._slot = np.unique(slot, return_inverse=True)
        self._flags = flags if settings.trust_markup else flags & (HEADLINE | IN_CELL)
        self._page, self._is_repeat = (
            segment_ids(self._bounds),
            2 * self._repeated > self._n_words,
        )

    def slot_counts(self) -> pa.Table:
        article_words = self._n_words * (
            self._flags & (IN_ARTICLE | FURNITURE) == IN_ARTICLE
        )
        article_counts = {
            "declared": article_words,
            "declared_everywhere": article_words * self._is_everywhere,
        }
        return self._sums(
            words=self._n_words, repeated=self._repeated, **article_counts
        )

    def slot_weights(self, slots: pa.Table) -> pa.Table:
        """Add a `weight` to each slot based on its amount of unique text.

        Repeated text gets a small weight so that a host with only duplicates still yields articles. The weight grows
        with the amount of text in the same container (usually small for comments), and is highest under a headline.
        """
        slots = slots.sort_by("slot")
        _, is_candidate = self._boilerplate(slots)
        weighted_words = (
            self._n_words * is_candidate * np.where(self._is_repeat, _REPEAT_WEIGHT, 1)
        )
        container_idx = (
            np.cumsum(self._joint < np.maximum(self._scope, np.roll(self._scope, 1)))
            + self._page
        )
        has_headline = (
            np.bincount(container_idx, is_candidate & (self._flags & HEADLINE > 0)) > 0
        )
        boost = np.sqrt(np.bincount(container_idx, weighted_words)) * np.where(
            has_headline, _HEADLINE_WEIGHT, 1
        )
        weights = self._sums(
            weight=weighted_words * boost[container_idx] / _WEIGHT_UNIT
        )
        return slots.append_column("weight", weights["weight"])

    def verdicts(self, slots: pa.Table) -> pa.Table:
        slots = slots.sort_by("slot")
        is_boilerplate, is_candidate = self._boilerplate(slots)
        weights = slots["weight"].to_numpy()[self._slot]
        is_kept = np.zeros_like(is_candidate)
        for start, end in zip(self._bounds[:-1].tolist(), self._bounds[1:].tolist()):
            if (candidates := start + np.flatnonzero(is_candidate[start:end])).size:
                is_kept[self._article(candidates, weights, self._is_repeat)] = True
        pages = self._pages.select([*SHARD_KEYS, "content"])
        return _with_list_columns(
            pages, self._bounds, is_boilerplate=is_boilerplate, is_kept=is_kept
        )

    def _boilerplate(self, slots: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return block masks for boilerplate and for article candidates (neither boilerplate nor page chrome)."""
        is_template, preserve_articles = (
            slots[name].to_numpy()[self._slot]
            for name in ("is_template", "spares_articles")
        )
        is_exempt = preserve_articles & (
            self._flags & (IN_ARTICLE | FURNITURE) == IN_ARTICLE
        )
        is_boilerplate = (self._is_everywhere | is_template) & ~is_exempt
        return is_boilerplate, ~is_boilerplate & (self._flags & FURNITURE == 0)

    def _sums(self, **block_columns: np.ndarray) -> pa.Table:
        """Return the distinct `pages` count and the integer sum of each column per `slot`, sorted by slot.

        Duplicate pages contribute once, using the largest of their per-page sums.
        """
        version_idx = np.unique(self._pages["version"].to_numpy(), return_inverse=True)[
            1
        ]
        slot_page_keys, slot_page_idx = np.unique(
            self._slot * len(version_idx) + self._page, return_inverse=True
        )
        slot_idx, page_idx = np.divmod(slot_page_keys, len(version_idx))
        slot_version_keys, slot_version_idx = np.unique(
            slot_idx << 32 | version_idx[page_idx], return_inverse=True
        )
        sums = {"slot": self._slots, "pages": np.bincount(slot_version_keys >> 32)}
        for name, values in block_columns.items():
            version_max = np.zeros(len(slot_version_keys), np.int64)
            np.maximum.at(
                version_max,
                slot_version_idx,
                np.rint(np.bincount(slot_page_idx, values)).astype(np.int64),
            )
            sums[name] = np.diff(offsets(version_max)[offsets(sums["pages"])])
        return _with_shard_keys(pa.table(sums), self._pages)

    def _article(
        self, candidates: np.ndarray, weights: np.ndarray, is_repeat: np.ndarray
    ) -> np.ndarray:
        """Select a page's candidate blocks in the element enclosing its highest-weight slot, plus their headline.

        Nested containers are included only between the element's own blocks; leading and trailing ones are asides.
        """
        semantic_flags = self._flags[candidates] & SEMANTIC_CONTENT_MASK
        preferred = candidates[semantic_flags == semantic_flags.max()]
        body = preferred[
            self._slot[preferred] == self._slot[preferred[weights[preferred].argmax()]]
        ]
        body = body if is_repeat[body].all() else body[~is_repeat[body]]
        depth = self._joint[body[0] + 1 : body[-1] + 1].min(
            initial=self._scope[body[0]]
        )
        element_idx = np.cumsum(self._joint[candidates[0] : candidates[-1] + 1] < depth)
        article = candidates[
            element_idx[candidates - candidates[0]]
            == element_idx[body[0] - candidates[0]]
        ]
        is_nested = (self._scope[article] > self._scope[body[0]]) & (
            self._flags[article] & (IN_CELL | SEMANTIC_CONTENT_MASK) == 0
        )
        first, last = np.flatnonzero(~is_nested)[[0, -1]]
        article = article[first : last + 1]
        headlines = candidates[
            (self._flags[candidates] & HEADLINE > 0) & (candidates <= article[-1])
        ]
        return np.append(article, headlines[-1:])
