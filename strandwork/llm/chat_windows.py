"""Format conversations into training windows within a token budget, using only Spark built-ins.

A window contains whole turns: the conversation's system turn, some repeated history, and its own
new turns. Each turn is new in exactly one window, and assistant text is included in the loss mask
only in that window, so no target is trained on twice.

Each turn is assigned to a *cell* by the prefix sum of the tokens before it. The cell width is the
budget minus the system turn and the history. The turns that start in a cell form one window, and
the last of them gets a separate window if it overflows the budget. A row never contains much more
than one window of text.

A regular conversation is shuffled once, by id, and all steps reuse that partitioning. A long one is
range-partitioned into blocks, regardless of how its turns are numbered, and its prefix sums are
carried across blocks. Both paths produce the same windows.

Edge cases: a null text or role is treated as empty. Rows with a null ``conv_id`` form one
conversation. Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate rows are
kept as separate turns. The first turn is the system turn if its role is ``system``. Turns are never
truncated: one that does not fit alongside the system turn gets a window flagged ``over_budget``.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    col,
    concat,
    count,
    expr,
    first,
    greatest,
    isnull,
    lag,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    row_number,
    size,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
)

from strandwork.llm.chat_template import (
    TURN_END,
    escape,
    parse_turns,
    turn_header,
    unescape,
)
from strandwork.llm.corpus import sanitize_text
from strandwork.plans.joins import with_join_hint
from strandwork.plans.partitions import full_width
from strandwork.plans.projection import with_columns_once
from strandwork.plans.scratch import materialize, store

MAX_WINDOW_TOKENS = 1024
MAX_HISTORY_TOKENS = 256
# Per-turn overhead for the special tokens, role and newlines.
TEMPLATE_TOKENS = 5

# Conversations that exceed either limit are split across tasks.
LONG_TURNS = 1 << 14
LONG_BYTES = 16 << 20

_SORT_COLUMNS = ("is_unnumbered", "turn", "role", "text", "tokens")
_SYSTEM_TURN_EXPR = "if(role = 'system', struct(role, text, tokens), NULL)"


def estimate_tokens(text: Column) -> Column:
    """Estimate subword tokens: one per symbol and one per run of up to six letters or digits."""
    return regexp_count(text, lit(r"[\p{L}\p{N}]{1,6}|\S"))


def format_windows(
    conversations: DataFrame,
    budget: int = MAX_WINDOW_TOKENS,
    history: int = MAX_HISTORY_TOKENS,
    text_tokens: Column | None = None,
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``text``) into one row per training window.

    Up to ``history`` tokens of earlier turns are repeated. ``text_tokens`` supplies the exact token
    count of each turn's text, if known. The output columns are ``conv_id``, ``first_turn`` (0-based
    index of the first new turn), ``n_repeated`` (number of turns before it in the window),
    ``text``, ``loss_spans`` (``start`` and ``end`` in code points), ``n_tokens``, ``over_budget``.
    """
    return reduce(
        DataFrame.union,
        format_windows_by_size(conversations, budget, history, text_tokens),
    )


def format_windows_by_size(
    conversations: DataFrame,
    budget: int = MAX_WINDOW_TOKENS,
    history: int = MAX_HISTORY_TOKENS,
    text_tokens: Column | None = None,
) -> list[DataFrame]:
    """Return ``format_windows`` output separately for regular conversations and any long ones.

    The first DataFrame is still partitioned by ``conv_id``, so grouping by it needs no shuffle.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be at least 0 and less than the budget")
    token_count = (
        estimate_tokens(sanitize_text()) if text_tokens is None else text_tokens
    )
    turns = conversations.select(
        "conv_id",
        isnull("turn").alias("is_unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
        (greatest(token_count, lit(0)).cast("bigint") + TEMPLATE_TOKENS).alias(
            "tokens"
        ),
    )
    window_dfs = (
        _select_window_turns(_cells(df, budget, history))
        for df in _with_prefix_sums(turns)
    )
    return [
        _render_windows(df).withColumn("over_budget", col("n_tokens") > budget)
        for df in window_dfs
    ]


def read_windows(windows: DataFrame) -> DataFrame:
    """Parse each window, adding its ``new_turns`` and the ``loss_text`` its loss mask selects."""

    def extract_span_text(span: Column) -> Column:
        return unescape(
            substring("text", span["start"] + 1, span["end"] - span["start"])
        )

    turns = parse_turns(col("text"))
    return windows.withColumns(
        {
            "new_turns": F.filter(turns, lambda _, index: index >= col("n_repeated")),
            "loss_text": array_join(transform("loss_spans", extract_span_text), ""),
        }
    )


def _with_prefix_sums(turns: DataFrame) -> list[DataFrame]:
    """Add per-conversation prefix sums, returning the regular conversations, then any long ones."""
    long_ids = store(
        turns.groupBy(col("conv_id").alias("long_id"))
        .agg(count("*").alias("turns"), F.sum(octet_length("text")).alias("bytes"))
        .filter(f"turns > {LONG_TURNS} OR bytes > {LONG_BYTES}")
        .select("long_id")
    )
    if not long_ids.row_count:
        return [_prefix_sums_within_groups(turns, "conv_id")]
    is_long = expr("conv_id <=> long_id")
    return [
        _prefix_sums_within_groups(
            turns.join(with_join_hint(long_ids), is_long, "left_anti"), "conv_id"
        ),
        _prefix_sums_across_blocks(
            _sorted_blocks(turns.join(with_join_hint(long_ids), is_long, "left_semi"))
        ),
    ]


def _prefix_sums_within_groups(turns: DataFrame, *keys: str) -> DataFrame:
    """Add the turn index (``place``), token offset (``before``) and ``system`` turn per group."""
    window_spec = Window.partitionBy(*keys).orderBy(*_SORT_COLUMNS)
    running_frame = window_spec.rowsBetween(Window.unboundedPreceding, 0)
    return turns.withColumns(
        {
            "place": row_number().over(window_spec).cast("bigint") - 1,
            "before": F.sum("tokens").over(running_frame) - col("tokens"),
            "previous_tokens": lag("tokens").over(window_spec),
            "system": first(expr(_SYSTEM_TURN_EXPR)).over(running_frame),
        }
    )


def _sorted_blocks(turns: DataFrame) -> DataFrame:
    """Add a ``block`` id that increases in turn order. Even duplicate rows can span blocks.

    Both the tie-breaker ids and the range partition boundaries are nondeterministic, so each step
    is materialized to prevent recomputation.
    """
    with_row_ids = materialize(turns.withColumn("copy", monotonically_increasing_id()))
    partitioned = with_row_ids.repartitionByRange(
        full_width(with_row_ids), "conv_id", *_SORT_COLUMNS, "copy"
    )
    return materialize(
        partitioned.withColumn("block", spark_partition_id()).drop("copy")
    )


def _prefix_sums_across_blocks(turns: DataFrame) -> DataFrame:
    """Compute prefix sums per block, offset by the totals of the conversation's earlier blocks."""
    # Wrap the id in a struct to make the join key null-safe.
    turns = turns.withColumn("conversation", struct("conv_id"))
    first_turn = expr(
        f"min(struct(is_unnumbered, turn, role, {_SYSTEM_TURN_EXPR} AS system))"
    )
    window_spec = Window.partitionBy("conversation").orderBy("block")
    block_offsets = (
        turns.groupBy("conversation", "block")
        .agg(
            count("*").alias("turns"),
            F.sum("tokens").alias("sum"),
            first_turn.alias("opening"),
        )
        .select(
            "conversation",
            "block",
            (F.sum("turns").over(window_spec) - col("turns")).alias("earlier_turns"),
            (F.sum("sum").over(window_spec) - col("sum")).alias("earlier_tokens"),
            first("opening.system").over(window_spec).alias("first_system"),
        )
    )
    adjusted_columns = {
        "place": col("earlier_turns") + col("place"),
        "before": col("earlier_tokens") + col("before"),
        "system": col("first_system"),
    }
    local_sums = _prefix_sums_within_groups(turns, "conversation", "block")
    return local_sums.join(
        block_offsets.hint("merge"), ["conversation", "block"]
    ).withColumns(adjusted_columns)


def _cells(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Collect each cell's ``turns`` in order, preceded by its candidate history turns."""
    assigned_turns = (
        turns.withColumn("before", expr("before - zeroifnull(system.tokens)"))
        .withColumn("room", expr(f"greatest({budget} - zeroifnull(system.tokens), 0)"))
        .withColumn("history", expr(f"least({history}, room div 2)"))
        .withColumn("width", expr("greatest(room - history, 1)"))
        .withColumn("home", expr("greatest(before, 0) div width"))
    )
    is_next_cell_history = "before >= 0 AND (home + 1) * width - before <= history"
    is_first_in_cell = (
        "previous_tokens IS NULL OR before - previous_tokens < home * width"
    )
    turn_struct = "struct(place, before, tokens, role, text, cell = home AS is_new)"
    return (
        assigned_turns.withColumn(
            "cell", expr(f"explode(sequence(home, home + int({is_next_cell_history})))")
        )
        .groupBy("conv_id", "cell", "room", "history")
        .agg(
            expr(f"sort_array(collect_list({turn_struct})) AS turns"),
            expr(f"max(if({is_first_in_cell}, system, NULL)) AS system"),
            expr("min(if(cell = home, greatest(before, 0), NULL)) AS cell_start"),
        )
    )


def _select_window_turns(cells: DataFrame) -> DataFrame:
    """Return one row per window with all its ``turns``, of which the last ``n_new`` are new."""
    fits_budget = "(t.before <= cell_start OR t.before + t.tokens - cell_start <= room)"
    turn_groups = ", ".join(
        f"filter(turns, t -> t.is_new AND {cond})"
        for cond in (fits_budget, f"NOT {fits_budget}")
    )
    window_end = "element_at(new, -1).before + element_at(new, -1).tokens"
    history_start = f"greatest(new[0].before - history, {window_end} - room, 0)"
    history_turns = (
        f"filter(turns, t -> t.place < new[0].place AND t.before >= {history_start})"
    )
    system_turn = "filter(array(system), t -> t IS NOT NULL AND new[0].place > 0)"
    projection = "t -> struct(t.role, t.text, t.tokens)"
    windows = cells.withColumn(
        "new", expr(f"explode(filter(array({turn_groups}), s -> size(s) > 0))")
    )
    return windows.selectExpr(
        "conv_id",
        "new[0].place AS first_turn",
        "size(new) AS n_new",
        f"transform({system_turn}, {projection}) || transform({history_turns} || new, {projection}) AS turns",
    )


def _render_windows(windows: DataFrame) -> DataFrame:
    n_repeated = size("turns") - col("n_new")

    def render_turn(turn: Column, index: Column) -> Column:
        return struct(
            turn_header(turn["role"]).alias("header"),
            escape(turn["text"]).alias("body"),
            ((turn["role"] == "assistant") & (index >= n_repeated)).alias("is_target"),
        )

    def accumulate_spans(acc: Column, part: Column) -> Column:
        start = acc["offset"] + length(part["header"])
        end = start + length(part["body"])
        with_span = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(part["is_target"], with_span).otherwise(acc["spans"])
        return struct((end + len(TURN_END)).alias("offset"), spans.alias("spans"))

    initial_acc = expr(
        "struct(0 AS offset, array()::array<struct<start: int, end: int>> AS spans)"
    )
    texts = transform(
        "parts", lambda part: concat(part.header, part.body, lit(TURN_END))
    )
    return with_columns_once(windows, parts=transform("turns", render_turn)).select(
        "conv_id",
        "first_turn",
        n_repeated.alias("n_repeated"),
        array_join(texts, "").alias("text"),
        aggregate("parts", initial_acc, accumulate_spans)["spans"].alias("loss_spans"),
        expr("aggregate(turns, 0L, (total, t) -> total + t.tokens) AS n_tokens"),
    )
