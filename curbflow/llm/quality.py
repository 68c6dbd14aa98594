"""Quality filters with adaptive thresholds per language and source. Uses only built-in Spark functions.

Metrics are computed once per text. Texts that pass the two base rules feed a quantile sketch per language,
source and signal. Each sketch yields outlier fences around its median, which are joined back to flag the
texts. This lets code have more symbols than news, and German longer words than English. Unlike a fixed
percentile cutoff, it drops nothing from a clean source.

Symbol, duplicate-line and repeated-word counts are usually zero, so their quartiles are uninformative. These signals
get a second, inner fence based on an upper quantile of the texts within the quartile-based outer fence. To allow for
sampling noise, a text may exceed the inner fence by sqrt(n) events, where n is its line or word count. Long texts
may also repeat more words, because each n-gram has more chances to match another by coincidence.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    max_by,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from curbflow.functions.columns import (
    evaluate_each_once,
    let_bind,
    true_condition_names,
    evaluate_once,
)
from curbflow.llm import quantile_sketch
from curbflow.llm.corpus import text_of
from curbflow.operators.joins import salted_join
from curbflow.scratch import materialize

# In Spark regexes, whitespace means the space character and the characters from tab to carriage return.
WORD_PATTERN = r"\S+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Distance from the median to a fence, in multiples of the spread: about four standard deviations for normal data.
FENCE_MULTIPLIER = 6.0
MIN_GROUP_SIZE = 50
UPPER_QUANTILE = 0.95

# Above this many groups, use a shuffle join instead of broadcasting the fences.
MOST_BROADCAST_GROUPS = 100_000


@dataclass(frozen=True)
class Signal:
    """A ratio of two metrics. `least_spread` is a minimum spread that stops fences collapsing in low-variance groups.

    Signals that count rare events set `event_size`, the amount one event adds to the numerator. If an event is
    a match between two parts of a text, `coincidence` is the probability that any two match in ordinary prose.
    """

    numerator: str
    denominator: str
    least_spread: float
    may_be_too_low: bool = False
    event_size: int | None = None
    coincidence: float = 0.0

    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator)

    def is_within(self, fence: Column) -> Column:
        upper_bound = fence["high"]
        if self.event_size:
            noise_margin = try_divide(lit(self.event_size), sqrt(self.denominator))
            coincidence_margin = (
                self.event_size * self.coincidence * col(self.denominator)
            )
            upper_bound = least(
                upper_bound, fence["usual"] + noise_margin + coincidence_margin
            )
        return self.value().between(fence["low"], upper_bound)


_NGRAM_SIZE = 3

SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.4, may_be_too_low=True),
    "symbols": Signal("n_symbols", "n_words", 0.015, event_size=1),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.09, event_size=1),
    "repeated_words": Signal(
        "n_repeat_words", "n_words", 0.075, event_size=_NGRAM_SIZE, coincidence=1e-5
    ),
}

_LOW_32_BITS_MASK = 2**32 - 1


def evaluate_quality(
    docs: DataFrame,
    fence_multiplier: float = FENCE_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return the id, `compute_text_metrics` counts and quality flags for each row of `docs`.

    `base_failed` flags texts with fewer than 50 words or with more than half their words repeated. `outliers`
    lists the signals outside their fences, and `kept` is true if neither applies. Groups with fewer than
    `min_group_size` texts passing the base rules fall back to language-level, then corpus-level fences.

    Requires `doc_id`, `text`, `lang` and `source`; other columns are ignored. Null text is treated as empty
    and fails. A null language or source forms its own group. Duplicate rows are counted and preserved.
    Fences are inclusive, texts are never truncated, and empty input gives empty output.
    """
    return _with_quality_flags(
        docs, col("doc_id"), fence_multiplier, min_group_size
    ).withColumnRenamed("carried", "doc_id")


def drop_low_quality(
    docs: DataFrame,
    fence_multiplier: float = FENCE_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all input columns."""
    return (
        _with_quality_flags(docs, struct("*"), fence_multiplier, min_group_size)
        .filter("kept")
        .select("carried.*")
    )


def compute_text_metrics(docs: DataFrame, *kept: Column) -> DataFrame:
    """Return the `kept` passthrough columns plus metrics for `text`, computed per row in O(n log n) time.

    `n_words` and `word_chars` count words and their code points, `n_symbols` matches of `SYMBOL_PATTERN`,
    `n_lines` non-blank lines and `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts
    the words covered by a trigram that occurs more than once.
    """
    words, lines = col("words"), col("lines")
    parsed_cols = evaluate_each_once(
        regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words"),
        sort_array(
            F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
        ).alias("lines"),
        regexp_count("text", lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": size(F.filter(lines, lambda line, i: line == get(lines, i - 1))),
        "n_repeat_words": _count_covered_words(
            _repeated_ngram_starts(words, col("runs"))
        ),
        "n_lines": size(lines),
    }
    return (
        docs.select(struct(*kept).alias("kept"), text_of().alias("text"))
        .select("kept", parsed_cols)
        .withColumn("runs", evaluate_once(_ngrams_by_hash(words)))
        .select(
            "kept.*",
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
        )
    )


def fit_fences(
    metrics: DataFrame,
    fence_multiplier: float = FENCE_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute a `fences` struct of every signal's bounds for each `group` (a struct of language and source)."""
    signal_cols = (
        when(~col("base_failed"), signal.value()).alias(name)
        for name, signal in SIGNALS.items()
    )
    signal_values = metrics.select("group", *signal_cols).unpivot(
        "group", None, "signal", "value"
    )
    sketches = quantile_sketch.build_sketch(
        signal_values, ["group", "signal"], "value"
    ).withColumn("scope", _explode_grouping_levels())

    keys = ["scope", "signal"]
    merged = materialize(quantile_sketch.merge(sketches, keys))
    quartiles = quantile_sketch.estimate_quantiles(
        merged, keys, q1=0.25, q2=0.5, q3=0.75
    )
    outer_fences = quartiles.filter(
        (col("count") >= min_group_size) | (size("scope") == 0)
    )
    outer_fences = outer_fences.select(*keys, "q2", *_fence_bounds(fence_multiplier))
    inliers = merged.join(outer_fences, keys).filter(
        quantile_sketch.bucket_value() <= col("high")
    )
    fences_by_scope = (
        quantile_sketch.estimate_quantiles(
            inliers, outer_fences.columns, upper=UPPER_QUANTILE
        )
        .withColumn("usual", col("q2") + fence_multiplier * (col("upper") - col("q2")))
        .groupBy("scope")
        .agg(struct(*map(_fence, SIGNALS)).alias("fences"))
    )
    candidates = (
        metrics.select("group")
        .distinct()
        .withColumn("scope", _explode_grouping_levels())
        .join(fences_by_scope, "scope", "left")
    )
    most_specific = max_by("fences", when(col("fences").isNotNull(), size("scope")))
    return candidates.groupBy("group").agg(most_specific.alias("fences"))


def _with_quality_flags(
    docs: DataFrame,
    passthrough_col: Column,
    fence_multiplier: float,
    min_group_size: int,
) -> DataFrame:
    metrics = compute_text_metrics(
        docs, passthrough_col.alias("carried"), struct("lang", "source").alias("group")
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    metrics = materialize(
        metrics.withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)
    )

    fences = materialize(fit_fences(metrics, fence_multiplier, min_group_size))
    if fences.count() <= MOST_BROADCAST_GROUPS:
        joined = metrics.join(broadcast(fences), "group")
    else:
        joined = salted_join(metrics, fences, ["group"])
    outlier_conditions = {
        name: ~signal.is_within(col("fences")[name]) for name, signal in SIGNALS.items()
    }
    outliers = true_condition_names(outlier_conditions)
    flag_cols = {
        "kept": ~col("base_failed") & (size(outliers) == 0),
        "outliers": outliers,
    }
    return joined.withColumns(flag_cols).drop("group", "fences")


def _explode_grouping_levels() -> Column:
    """Explode into one row per grouping level: corpus, language, and (language, source)."""
    lang = col("group.lang").cast("string")
    source = col("group.source").cast("string")
    return explode(array(array(), array(lang), array(lang, source)))


def _fence_bounds(fence_multiplier: float) -> list[Column]:
    """Return the `low` and `high` fence columns.

    The spread is the distance from the median to the nearer quartile, so outliers on the other side cannot inflate it.
    """
    median, signal_name = col("q2"), col("signal")
    min_spread = coalesce(
        *(
            when(signal_name == name, signal.least_spread)
            for name, signal in SIGNALS.items()
        )
    )
    has_lower_bound = signal_name.isin(
        [name for name, signal in SIGNALS.items() if signal.may_be_too_low]
    )
    margin = fence_multiplier * greatest(
        least(median - col("q1"), col("q3") - median), min_spread
    )
    return [
        when(has_lower_bound, median - margin).otherwise(0.0).alias("low"),
        (median + margin).alias("high"),
    ]


def _fence(name: str) -> Column:
    bounds = (
        F.max(when(col("signal") == name, col(bound))).alias(bound)
        for bound in ("low", "high", "usual")
    )
    return struct(*bounds).alias(name)


def _ngram_at(words: Column, start: Column) -> list[Column]:
    return [words[start + offset] for offset in range(_NGRAM_SIZE)]


def _ngrams_by_hash(words: Column) -> Column:
    """Return the n-grams as sorted, packed integers, which sort much faster than strings.

    The high 32 bits hold the n-gram's hash and the low 32 bits its start index.
    """

    def pack_ngram(start: Column) -> Column:
        return (
            xxhash64(*_ngram_at(words, start))
            .bitwiseAND(~_LOW_32_BITS_MASK)
            .bitwiseOR(start)
        )

    starts = when(
        size(words) >= _NGRAM_SIZE, sequence(lit(0), size(words) - _NGRAM_SIZE)
    )
    return sort_array(transform(starts.otherwise(array()), pack_ngram))


def _repeated_ngram_starts(words: Column, packed_ngrams: Column) -> Column:
    """Return the start indices of repeated n-grams. Only n-grams with matching hashes are compared as strings."""

    def unpack_ngram(ngram: Column) -> Column:
        start = ngram.bitwiseAND(_LOW_32_BITS_MASK).cast("int")
        return struct(
            concat_ws(" ", *_ngram_at(words, start)).alias("text"), start.alias("start")
        )

    candidates = _adjacent_duplicates(
        packed_ngrams, lambda ngram: shiftright(ngram, 32)
    )
    sorted_by_text = sort_array(transform(candidates, unpack_ngram))
    return let_bind(
        sorted_by_text,
        lambda ngrams: _adjacent_duplicates(ngrams, lambda ngram: ngram["text"]),
    )["start"]


def _adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the array elements that share a key with an adjacent element."""

    def is_duplicate(item: Column, i: Column) -> Column:
        return (key(item) == key(get(sorted_array, i - 1))) | (
            key(item) == key(get(sorted_array, i + 1))
        )

    return F.filter(sorted_array, is_duplicate)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at `starts`, counting overlapping words once."""

    def count_new_words(sorted_starts: Column) -> Column:
        return transform(
            sorted_starts,
            lambda start, i: least(start - get(sorted_starts, i - 1), lit(_NGRAM_SIZE)),
        )

    return aggregate(
        let_bind(sort_array(starts), count_new_words), lit(0), lambda acc, x: acc + x
    )
