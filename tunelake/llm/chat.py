"""Format conversations as training windows within a token budget, using only Spark SQL.

A turn is rendered as `<|im_start|>role<|im_sep|>text<|im_end|>`. Prefix sums of the token counts
give each turn's offset in its conversation, which is divided into strides. A window contains the
system turn, as much recent history as fits, and the turns that end in one stride.

Ordinary conversations are shuffled once, and every later step preserves that partitioning. A
conversation too large for one task is summed in slices and its windows are distributed across all
tasks. In both cases, no row holds more than one window.
"""

import re
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tunelake.llm.patterns import prefix_scan
from tunelake.llm.rows import text_or_empty
from tunelake.operators.joins import lookup_join
from tunelake.operators.sequences import with_running_aggregate
from tunelake.operators.skew import HotKeys
from tunelake.workspace import materialize

OPEN = "<|im_start|>"
SEPARATE = "<|im_sep|>"
CLOSE = "<|im_end|>"

# The chat template's markers, plus those that other common tokenizers treat as control tokens.
CONTROL_STRINGS = (
    OPEN,
    SEPARATE,
    CLOSE,
    "<|endoftext|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
)

# Matches the first character of a control string when the rest follows after optional backslashes.
_CONTROL_START_PATTERN = "|".join(
    rf"{re.escape(marker[0])}(?=\\*+{re.escape(marker[1:])})"
    for marker in CONTROL_STRINGS
)
_CONTROL_FIRST_CHARS = sorted({marker[0] for marker in CONTROL_STRINGS})
_MARKER_TOKENS = 3
_TURN_ORDER = ("turn", "role", "text")
_TURNS_PER_SLICE = 1024


def escape(text: Column) -> Column:
    """Insert a backslash into each control string, including those that are already escaped."""
    may_match = reduce(or_, map(text.contains, _CONTROL_FIRST_CHARS))
    return F.when(
        may_match, F.regexp_replace(text, f"({_CONTROL_START_PATTERN})", r"$1\\")
    ).otherwise(text)


def unescape(text: Column) -> Column:
    """Remove one backslash from each escaped control string, exactly inverting `escape`."""
    unescaped = F.regexp_replace(text, rf"({_CONTROL_START_PATTERN})\\", "$1")
    return F.when(text.contains("\\"), unescaped).otherwise(text)


def estimate_tokens(text: Column) -> Column:
    """Estimate the subword token count as one token per 4 letters, 3 digits or other symbol."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,4}|\p{N}{1,3}|\s{2,8}|\S"))


def format_windows(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 256,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Build training windows from rows of (conv_id, turn, role, text), ignoring other columns.

    Each window has a `conv_id`, a `window` number that increases within the conversation, `text`
    and `n_tokens`. Its first `n_repeated` turns appeared in an earlier window: the conversation's
    opening system turn, and up to `history` tokens of the preceding turns. `loss_spans` (code
    points, end exclusive) cover the remaining assistant texts, so each is a target exactly once.

    Turns are never truncated or dropped. A window exceeds the budget, and is marked `oversized`,
    only if a single turn doesn't fit alongside the system turn. Null roles and texts are treated as
    empty. Null turn numbers sort last, ties are broken by role and text, and duplicate rows are
    kept as separate turns. Rows with a null conv_id form one conversation.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be at least 0 and below the budget")
    counted_turns = _count_turn_tokens(turns, count_tokens)
    hot_keys = HotKeys(counted_turns, ["conv_id"])
    windows = _build_windows_in_partition(
        counted_turns.filter(~hot_keys.is_hot()), budget, history
    )
    if hot_keys:
        hot_windows = _build_windows_from_slices(
            counted_turns.filter(hot_keys.is_hot()), budget, history
        )
        windows = windows.unionByName(hot_windows)
    return _render_windows(windows, budget, history)


def parse_turns(text: Column) -> Column:
    """Parse a window's text into structs of each turn's original `role` and `text`."""

    def parse_turn(rendered: Column) -> Column:
        role, content = (
            unescape(F.substring_index(rendered, SEPARATE, side)) for side in (1, -1)
        )
        return F.struct(role.alias("role"), content.alias("text"))

    pattern = f"(?s){re.escape(OPEN)}(.*?){re.escape(CLOSE)}"
    return F.transform(F.regexp_extract_all(text, F.lit(pattern)), parse_turn)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Extract the original texts covered by a window's loss mask."""

    def extract_span(span: Column) -> Column:
        return unescape(
            F.substring(text, span["start"] + 1, span["end"] - span["start"])
        )

    return F.transform(loss_spans, extract_span)


def _count_turn_tokens(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Escape each turn and add its `tokens` count, including the template markers."""
    escaped = turns.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("turn"),
        escape(text_or_empty("role")).alias("role"),
        escape(text_or_empty("text")).alias("text"),
    )
    tokens = count_tokens(F.col("role")) + count_tokens(F.col("text")) + _MARKER_TOKENS
    return escaped.withColumn("tokens", tokens.cast("long"))


def _build_windows_in_partition(
    turns: DataFrame, budget: int, history: int
) -> DataFrame:
    """Build windows with their `system` turn, processing each conversation in one partition."""

    def window_spec(*order: str, frame_end: int = 0) -> WindowSpec:
        ordered = Window.partitionBy("conv_id").orderBy(*order)
        return ordered.rowsBetween(Window.unboundedPreceding, frame_end)

    system_tokens = F.when(F.col("role") == "system", F.col("tokens")).otherwise(0)
    with_offsets = turns.withColumns(
        {
            "end": F.sum("tokens").over(window_spec(*_TURN_ORDER)),
            "total": F.sum("tokens").over(
                window_spec(*_TURN_ORDER, frame_end=Window.unboundedFollowing)
            ),
            "reserved": F.first(system_tokens).over(window_spec(*_TURN_ORDER)),
        }
    )
    system_turn = F.first(F.when(F.col("window") < 0, F.col("turns")[0])).over(
        window_spec("window")
    )
    return _collect_window_turns(with_offsets, budget, history).withColumn(
        "system", system_turn
    )


def _build_windows_from_slices(
    turns: DataFrame, budget: int, history: int
) -> DataFrame:
    """Build windows with their `system` turn for conversations too large for a single task."""
    turns = turns.withColumns(
        {
            "conv": F.struct("conv_id"),
            "stretch": F.floor(F.col("turn") / _TURNS_PER_SLICE),
        }
    )
    # Slices skewed by duplicate turn numbers are split further on the remaining sort keys.
    is_hot_slice = HotKeys(turns, ["conv", "stretch"]).is_hot()
    slice_key = F.struct(
        "stretch",
        F.when(is_hot_slice, F.struct("turn", "role", F.left("text", F.lit(2)))),
    )
    with_offsets = materialize(
        with_running_aggregate(
            turns, ["conv"], _TURN_ORDER, slice_key, F.sum, "tokens", "end"
        )
    )

    is_system = (F.col("end") == F.col("tokens")) & (F.col("role") == "system")
    lengths = with_offsets.groupBy("conv").agg(
        F.max("end").alias("total"),
        F.max(F.when(is_system, F.col("end")).otherwise(0)).alias("reserved"),
    )
    windows = _collect_window_turns(
        lookup_join(with_offsets, lengths, ["conv"]), budget, history
    )
    windows = windows.withColumn("conv", F.struct("conv_id"))
    system_turns = with_offsets.filter(is_system).select(
        "conv", _turn_struct(F.lit(True)).alias("system")
    )
    return lookup_join(windows, system_turns, ["conv"], "left", with_offsets).drop(
        "conv"
    )


def _turn_struct(is_fresh: Column) -> Column:
    start = (F.col("end") - F.col("tokens")).alias("start")
    return F.struct(start, "end", "role", "text", is_fresh.alias("fresh"))


def _collect_window_turns(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Collect each window's candidate `turns` and the token range of its `fresh` turns.

    Input turns must have a `tokens` count, a cumulative `end` offset, the conversation's `total`
    token count, and the number of tokens `reserved` for its system turn.
    """
    turn = _turn_struct(F.col("fresh"))
    return (
        _assign_turns_to_windows(turns, budget, history)
        .groupBy("conv_id", "window", "reserved", "total")
        .agg(
            F.sort_array(F.collect_list(turn)).alias("turns"),
            F.min(F.when(turn["fresh"], turn["start"])).alias("first"),
            F.max("end").alias("last"),
        )
        .filter(F.col("first").isNotNull())
    )


def _assign_turns_to_windows(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Assign each turn to its primary window as `fresh`, and to the windows that may repeat it.

    Stride n maps to window 2n. A turn that starts before the overlap allowed for history would
    overflow that window, so it gets the odd window after the stride in which it starts. The system
    turn gets window -1.
    """
    reserved = F.col("reserved")
    total = F.col("total")
    end = F.col("end") - reserved
    start = end - F.col("tokens")
    # If the system turn exhausts the budget, size the strides by its length. Otherwise its
    # repetitions would dominate the output.
    capacity = F.when(reserved < budget, budget - reserved).otherwise(reserved)
    overlap = F.when(total <= budget, 0).otherwise(
        F.least(F.lit(history), F.floor(capacity / 2))
    )
    stride = capacity - overlap
    end_stride = F.floor((end - 1) / stride)
    primary_window = (
        F.when(start < 0, -1)
        .when(start < end_stride * stride - overlap, 2 * F.floor(start / stride) + 1)
        .otherwise(2 * end_stride)
    )
    has_next_stride = total - reserved > (end_stride + 1) * stride
    may_repeat = (start >= 0) & (F.col("tokens") <= overlap) & has_next_stride
    windows = F.sequence(
        "own", F.col("own") + F.when(F.col("may_repeat"), 2).otherwise(0)
    )
    return (
        turns.withColumns({"own": primary_window, "may_repeat": may_repeat})
        .withColumn("window", F.explode(windows))
        .withColumn("fresh", F.col("window") == F.col("own"))
    )


def _render_windows(windows: DataFrame, budget: int, history: int) -> DataFrame:
    reserved = F.col("reserved")
    first = F.col("first")
    turns = F.col("turns")

    def extend_history(start: Column, turn: Column) -> Column:
        fits = turn["start"] >= F.greatest(
            first - history, F.col("last") + reserved - budget
        )
        return F.when(fits & (turn["end"] == start), turn["start"]).otherwise(start)

    def render_turn(turn: Column) -> Column:
        return F.concat(
            F.lit(OPEN), turn["role"], F.lit(SEPARATE), turn["text"], F.lit(CLOSE)
        )

    def get_loss_span(turn: Column, end: Column) -> Column:
        end = end - len(CLOSE)
        span = F.struct((end - F.length(turn["text"])).alias("start"), end.alias("end"))
        return F.when(turn["fresh"] & (turn["role"] == "assistant"), span)

    system_turn = F.array_compact(
        F.array(F.col("system").withField("fresh", first <= reserved))
    )
    included_turns = F.concat(
        system_turn, F.filter(turns, lambda turn: turn["start"] >= F.col("since"))
    )
    history_start = F.greatest(
        F.aggregate(F.reverse(turns), first, extend_history), reserved
    )
    ends = prefix_scan(
        F.transform(turns, lambda turn: F.length(render_turn(turn))), lambda a, b: a + b
    )
    tokens = reserved + F.col("last") - F.col("since")
    # Every window includes the system turn, so it keeps its own window only if it is the only turn.
    return (
        windows.filter((F.col("window") >= 0) | (F.col("total") == reserved))
        .withColumn("since", history_start)
        .withColumn("turns", included_turns)
        .select(
            "conv_id",
            F.greatest("window", F.lit(0)).alias("window"),
            F.array_join(F.transform(turns, render_turn), "").alias("text"),
            tokens.alias("n_tokens"),
            F.size(F.filter(turns, lambda turn: ~turn["fresh"])).alias("n_repeated"),
            F.array_compact(F.zip_with(turns, ends, get_loss_span)).alias("loss_spans"),
            (tokens > budget).alias("oversized"),
        )
    )
