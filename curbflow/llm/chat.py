"""Split conversations into training texts that fit a token budget, using only built-in Spark functions.

Each turn is serialized as `<turn role>text</turn>` plus a newline, with &, < and > escaped as in XML. This
prevents marker injection and lets every text be parsed back.

A window's capacity is the budget minus the system turn. The cumulative token count of the other turns is divided
into ranges of that length, each overlapping the previous one by the history length. A turn is new in the first
range in which it ends. If it lies entirely in the overlap, it is repeated in the next range as context, excluded
from the training loss. A turn that starts before its range gets a standalone window. This needs only prefix sums,
so conversations of any length are formatted in parallel, and no aggregation collects more than one window.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrays_zip,
    ceil,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from curbflow.functions.columns import ColumnOrName, as_column, evaluate_once
from curbflow.llm.corpus import text_of
from curbflow.operators.ordered import (
    OrderedGroups,
    lead_value,
    group_first,
    count_before,
    sum_before,
)

BUDGET_TOKENS = 1024
HISTORY_TOKENS = 256
MARKER_TOKENS = 4

_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
_TURN_CLOSE_TAG = "</turn>\n"
_TURN_PATTERN = f"<turn ([^>]*)>([^<]*){_TURN_CLOSE_TAG}"


def estimate_tokens(text: ColumnOrName = "text") -> Column:
    """Estimate the subword token count: one token per six letters, three digits or other visible character."""
    return regexp_count(text_of(text), lit(r"[\p{L}&&[^\p{IsHan}]]{1,6}|\p{N}{1,3}|\S"))


def format_conversations(
    turns: DataFrame,
    budget: int = BUDGET_TOKENS,
    history: int = HISTORY_TOKENS,
    token_count: Column | None = None,
) -> DataFrame:
    """Split the conversations in `turns` (`conv_id`, `turn`, `role`, `text`) into windows, one per output row.

    Each row has `conv_id`, `first_turn` (the position of the first new turn), `text`, `n_repeated` (the number of
    leading context turns), `n_tokens` and `loss_spans` (the zero-based `start` and `end` code point offsets of
    the new assistant texts). `token_count` gives the number of tokens in a turn's text and defaults to an estimate.

    A system turn that opens the conversation is retained in every window. Turns are never truncated: a window
    exceeds the budget only if the system turn plus a single other turn does, and is then flagged `over_budget`.

    Null texts and roles are treated as empty, null turn numbers sort last, and null ids form one conversation.
    Turns with the same number, including duplicate rows, are all kept and ordered by role and text. Empty input
    produces no windows. Other columns are ignored.
    """
    if budget < 1 or history < 0:
        raise ValueError("the budget must be positive and the history not negative")
    indexed = _with_prefix_sums(
        turns, estimate_tokens() if token_count is None else token_count
    )
    exploded = indexed.select(
        "conv_id",
        "position",
        "item",
        "opening",
        inline(_window_assignments(budget, history)),
    )
    windows = exploded.groupBy("conv_id", "window").agg(
        sort_array(collect_list(struct("position", "is_new", "item"))).alias("turns"),
        F.min(when(col("is_new"), col("position"))).alias("first_turn"),
        F.max("opening.system").alias("system"),
    )
    system_turn = struct(
        lit(0).alias("position"),
        lit(False).alias("is_new"),
        col("system").alias("item"),
    )
    needs_system = col("system").isNotNull() & (col("first_turn") > 0)
    windows = windows.filter("first_turn IS NOT NULL").withColumn(
        "turns",
        evaluate_once(
            when(needs_system, concat(array(system_turn), "turns")).otherwise(
                col("turns")
            )
        ),
    )
    n_tokens = aggregate(
        "turns.item.tokens", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return windows.select(
        "conv_id",
        "first_turn",
        array_join("turns.item.written", "").alias("text"),
        size(F.filter("turns", lambda turn: ~turn["is_new"])).alias("n_repeated"),
        _loss_spans(col("turns")).alias("loss_spans"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget).alias("over_budget"),
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's `text`, adding `new_turns` (role and text) and `targets` (the text of each loss span)."""
    roles, texts = (
        transform(regexp_extract_all("text", lit(_TURN_PATTERN), idx), unescape)
        for idx in (1, 2)
    )
    turns = arrays_zip(roles.alias("role"), texts.alias("text"))

    def extract_target(span: Column) -> Column:
        return unescape(
            substring("text", span["start"] + 1, span["end"] - span["start"])
        )

    new_turns = F.filter(turns, lambda _, idx: idx >= col("n_repeated"))
    return windows.withColumns(
        {"new_turns": new_turns, "targets": transform("loss_spans", extract_target)}
    )


def escape(text: ColumnOrName) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[0]), lit(pair[1])),
        _ESCAPES,
        as_column(text),
    )


def unescape(text: ColumnOrName) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[1]), lit(pair[0])),
        _ESCAPES[::-1],
        as_column(text),
    )


def _with_prefix_sums(turns: DataFrame, token_count: Column) -> DataFrame:
    """Add each turn's serialized `item`, `position`, token counts (`before`, `next`) and the `opening` turn."""

    def normalize_turns(df: DataFrame) -> DataFrame:
        return df.select(
            "conv_id",
            col("turn").isNull().cast("int").alias("unnumbered"),
            zeroifnull("turn").alias("number"),
            text_of("role").alias("role"),
            text_of().alias("text"),
            (greatest(token_count.cast("bigint"), lit(0)) + MARKER_TOKENS).alias(
                "tokens"
            ),
        )

    open_tag = concat(lit("<turn "), escape("role"), lit(">"))
    item = struct(
        concat(open_tag, escape("text"), lit(_TURN_CLOSE_TAG)).alias("written"),
        when(col("role") == "assistant", length(open_tag)).alias("target_start"),
        "tokens",
    )
    ordered = OrderedGroups(
        turns,
        ["conv_id"],
        ["unnumbered", "number"],
        normalize_turns,
        tie_break=["role", "text"],
    )
    return ordered.annotate(
        position=count_before(),
        before=sum_before("tokens"),
        next=lead_value("tokens"),
        opening=group_first(
            struct(when(col("role") == "system", item).alias("system"))
        ),
    ).withColumn("item", item)


def _window_assignments(budget: int, history: int) -> Column:
    """Return a turn's (`window`, `is_new`) assignments. Range k is window 2k + 1, and its standalone turn is 2k."""
    system_tokens = zeroifnull("opening.system.tokens")
    capacity = when(system_tokens < budget, budget - system_tokens).otherwise(budget)
    overlap = least(lit(history), floor(capacity / 2))
    stride = capacity - overlap

    def get_window_id(start: Column, end: Column) -> Column:
        range_idx = greatest(ceil((end - capacity) / stride), lit(0))
        return 2 * range_idx + (start >= range_idx * stride).cast("int")

    tokens = col("tokens")
    start = col("before") - system_tokens
    end = start + tokens
    current_id = get_window_id(start, end)
    next_id = when(col("next").isNotNull(), get_window_id(end, end + col("next")))
    next_range_idx = floor(current_id / 2) + 1
    is_system = (col("position") == 0) & (system_tokens > 0)
    is_standalone_context = (
        (next_id % 2 == 0) & (tokens <= overlap) & (tokens + col("next") <= capacity)
    )
    assignments = [
        (when(is_system, zeroifnull(next_id)).otherwise(current_id), True),
        (
            when(
                ~is_system & (start >= next_range_idx * stride), 2 * next_range_idx + 1
            ),
            False,
        ),
        (when(~is_system & is_standalone_context, next_id), False),
    ]
    structs = [
        struct(window.alias("window"), lit(is_new).alias("is_new"))
        for window, is_new in assignments
    ]
    return F.filter(
        array(*structs), lambda assignment: assignment["window"].isNotNull()
    )


def _loss_spans(turns: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["chars"] + turn["item"]["target_start"]
        turn_end = acc["chars"] + length(turn["item"]["written"])
        span = struct(
            start.alias("start"), (turn_end - len(_TURN_CLOSE_TAG)).alias("end")
        )
        spans = when(
            turn["is_new"] & start.isNotNull(), array_append(acc["spans"], span)
        )
        return struct(
            turn_end.alias("chars"), spans.otherwise(acc["spans"]).alias("spans")
        )

    initial = struct(
        lit(0).alias("chars"),
        array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return aggregate(turns, initial, add_turn)["spans"]
