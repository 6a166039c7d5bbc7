"""Format conversations as training windows within a token budget, using only DataFrame functions.

A turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. In roles and texts,
``&`` is escaped as ``&amp;`` and ``<|`` as ``&lt;|``, which prevents marker injection and is fully reversible.

A window holds whole turns: the conversation's initial system turn, a few turns of history, and then as many new
turns as fit, based on prefix sums of their token counts. Every turn is new in exactly one window, and an
assistant's text is included in the loss mask only in that window.

Turns are numbered without sorting a whole conversation in one task, and windows are built within blocks of a fixed
number of turns, so conversations can be of any length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.plans.lineage import evaluate_once, stage_as_parquet
from holdfast.plans.lookup import salted_lookup
from holdfast.plans.ordered import with_row_number

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Per-turn overhead: the two markers, the role and two newlines.
TEMPLATE_TOKENS = 5

_TEXT_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))


@dataclass(frozen=True)
class TokenBudget:
    """Limits on a window's total ``tokens`` and on its history. A window's new turns never span two blocks."""

    tokens: int = 2_048
    history_turns: int = 2
    history_tokens: int = 512
    block_turns: int = 256

    def __post_init__(self):
        if not 0 <= self.history_turns < self.block_turns:
            raise ValueError(
                "history_turns must be at least 0 and less than block_turns"
            )


def estimate_tokens(text: Column) -> Column:
    """Estimate the token count without a tokenizer: one per four letters of a word, per digit and per symbol."""
    return F.regexp_count(text, F.lit(r"[A-Za-zÀ-ɏ]{1,4}|\S"))


def build_windows(
    turns: DataFrame, budget: TokenBudget = TokenBudget(), tokens: str | None = None
) -> DataFrame:
    """Build training windows from a DataFrame of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``tokens`` optionally names a column of exact token counts; null counts are estimated. Other columns are ignored.

    Each window has ``conv_id``, ``first_turn`` (the 0-based index of its first new turn), ``text``, ``n_tokens``,
    ``n_turns``, ``n_repeated`` (the number of repeated turns at its start), and ``loss_spans`` with a 0-based
    ``start`` and a ``length`` in code points. Turns are never truncated: an oversized turn gets its own window
    with the system turn, flagged ``over_budget``.

    A null role or text is treated as empty. Turns are ordered by ``turn``, nulls last, then by role and text.
    Duplicate rows count as separate turns. Rows with a null ``conv_id`` form one conversation.
    """
    blocks = _group_into_blocks(_index_turns(turns, tokens), budget)
    prefix_sums = F.aggregate(
        "turns.n_tokens",
        F.array(F.lit(0).cast("long")),
        lambda acc, n: F.array_append(acc, _last(acc) + n),
    )
    n_before = F.size(
        F.filter(
            "turns.place", lambda index: index < F.col("block") * budget.block_turns
        )
    )
    block_stats = F.struct(
        prefix_sums.alias("sums"),
        n_before.alias("n_before"),
        F.col("turns.is_system")[0].cast("int").alias("n_system"),
    )
    blocks = blocks.select(
        "conv_id", "turns", evaluate_once(block_stats).alias("measures")
    )
    blocks = blocks.select("conv_id", "turns", "measures.*").filter(
        F.col("n_before") < F.size("turns")
    )
    with_spans = blocks.select("*", evaluate_once(_window_spans(budget)).alias("spans"))
    windows = with_spans.select(
        "conv_id", F.inline(F.transform("spans", _window_turns))
    )

    n_tokens = F.aggregate(
        "turns.n_tokens", F.lit(0).cast("long"), lambda acc, n: acc + n
    )
    return windows.select(
        "conv_id",
        F.get("turns.place", "n_repeated").alias("first_turn"),
        F.array_join("turns.written", "").alias("text"),
        n_tokens.alias("n_tokens"),
        F.size("turns").alias("n_turns"),
        "n_repeated",
        _loss_spans().alias("loss_spans"),
        (n_tokens > budget.tokens).alias("over_budget"),
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text and add its new ``turns`` and the ``targets`` in its loss mask, both unescaped."""

    def parse_turn(rendered: Column) -> Column:
        newline_pos = F.instr(rendered, "\n")
        role = F.substr(
            rendered, F.lit(len(TURN_START) + 1), newline_pos - len(TURN_START) - 1
        )
        text = F.substr(rendered, newline_pos + 1)
        return F.struct(
            _unescape(role, _ROLE_ESCAPES).alias("role"),
            _unescape(text, _TEXT_ESCAPES).alias("text"),
        )

    def extract_target(span: Column) -> Column:
        return _unescape(
            F.substr("text", span["start"] + 1, span["length"]), _TEXT_ESCAPES
        )

    n_repeated = F.col("n_repeated")
    new_turns = F.slice(
        F.split("text", rf"\Q{TURN_END}\E"),
        n_repeated + 1,
        F.col("n_turns") - n_repeated,
    )
    parsed_columns = {
        "turns": F.transform(new_turns, parse_turn),
        "targets": F.transform("loss_spans", extract_target),
    }
    return windows.withColumns(parsed_columns)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Return one audit row per conversation, with the sizes and SHA-256 digests of its parsed turns and targets.

    A SHA-256 cannot be combined from partial digests, so this audit, unlike :func:`build_windows`, requires each
    conversation's text to fit in one row.
    """
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    part = F.struct(
        "first_turn",
        F.array_join(lines, "").alias("turns"),
        F.array_join("targets", "").alias("loss"),
    )
    conversations = parse_windows(windows).groupBy("conv_id")
    conversations = conversations.agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list(part)).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    loss_text = F.array_join("parts.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("parts").alias("n_windows"),
    )


def _index_turns(turns: DataFrame, tokens: str | None) -> DataFrame:
    """Build a ``turn`` struct per row, with its index first. ``conversation`` is a struct so joins are null-safe."""
    text = F.coalesce("text", F.lit(""))
    n_tokens = (
        F.coalesce(*([tokens] if tokens else []), estimate_tokens(text)).cast("long")
        + TEMPLATE_TOKENS
    )
    rows = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text.alias("text"),
        n_tokens.alias("n_tokens"),
    )
    sort_keys = [F.asc_nulls_last("turn"), "role", F.substring("text", 1, 16)]
    header = F.concat(
        F.lit(TURN_START), _escape(F.col("role"), _ROLE_ESCAPES), F.lit("\n")
    )
    turn = F.struct(
        (F.col("number") - 1).alias("place"),
        F.concat(header, _escape(F.col("text"), _TEXT_ESCAPES), F.lit(TURN_END)).alias(
            "written"
        ),
        "n_tokens",
        F.expr("role = 'system' AND number = 1").alias("is_system"),
        F.expr("role = 'assistant'").alias("is_target"),
    )
    numbered = with_row_number(
        rows, ["conv_id"], sort_keys, "number", tiebreak=["text"]
    )
    return stage_as_parquet(
        numbered.select(F.struct("conv_id").alias("conversation"), turn.alias("turn"))
    )


def _group_into_blocks(indexed: DataFrame, budget: TokenBudget) -> DataFrame:
    """Collect each block's ``turns`` in order, preceded by the system turn and history from the previous block."""
    block_size = budget.block_turns
    own_block = f"turn.place div {block_size}"
    last_block = f"(turn.place + {budget.history_turns}) div {block_size}"
    exploded = indexed.selectExpr(
        "conversation", "turn", f"explode(sequence({own_block}, {last_block})) AS block"
    )
    later_blocks = indexed.filter(
        f"turn.place > 0 AND turn.place % {block_size} = 0"
    ).selectExpr("conversation", f"{own_block} AS block")
    system_turns = salted_lookup(
        later_blocks, indexed.filter("turn.is_system"), ["conversation"], ["block"]
    )
    rows = exploded.unionByName(system_turns.filter(F.col("turn").isNotNull()))
    sorted_turns = F.sort_array(F.collect_list("turn")).alias("turns")
    return rows.groupBy(F.col("conversation.conv_id").alias("conv_id"), "block").agg(
        sorted_turns
    )


def _window_spans(budget: TokenBudget) -> Column:
    """Compute the start indexes of the ``history`` and ``new`` turns for each window in a block."""
    n_system = F.col("n_system")
    n_turns = F.size("turns")
    available_tokens = budget.tokens - F.get("sums", n_system)

    def count_tokens(start: Column, end: Column) -> Column:
        return F.get("sums", end) - F.get("sums", start)

    def start_window(first_new: Column) -> Column:
        history_budget = F.least(
            F.lit(budget.history_tokens),
            available_tokens - count_tokens(first_new, first_new + 1),
        )
        starts = F.sequence(
            F.greatest(n_system, first_new - budget.history_turns), first_new
        )
        history_start = F.coalesce(
            F.array_min(
                F.filter(
                    starts,
                    lambda start: count_tokens(start, first_new) <= history_budget,
                )
            ),
            first_new,
        )
        return F.struct(history_start.alias("history"), first_new.alias("new"))

    def add_turn(spans: Column, index: Column) -> Column:
        fits = (index <= _last(spans)["new"]) | (
            count_tokens(_last(spans)["history"], index + 1) <= available_tokens
        )
        return F.when(fits, spans).otherwise(F.array_append(spans, start_window(index)))

    initial_spans = F.array(start_window(F.greatest(n_system, "n_before"))).cast(
        "array<struct<history int, new int>>"
    )
    return F.aggregate(F.sequence(F.lit(0), n_turns - 1), initial_spans, add_turn)


def _window_turns(span: Column, number: Column) -> Column:
    end = F.coalesce(F.get("spans", number + 1)["new"], F.size("turns"))
    turns = F.concat(
        F.slice("turns", 1, "n_system"),
        F.slice("turns", span["history"] + 1, end - span["history"]),
    )
    is_first_window = (F.col("n_before") == 0) & (number == 0)
    n_repeated = F.when(is_first_window, 0).otherwise(
        F.col("n_system") + span["new"] - span["history"]
    )
    return F.struct(turns.alias("turns"), n_repeated.alias("n_repeated"))


def _loss_spans() -> Column:
    lengths = F.transform("turns.written", lambda rendered: F.length(rendered))
    header_length = len(f"{TURN_START}assistant\n")

    def build_spans(offsets: Column) -> Column:
        def build_span(is_target: Column, index: Column) -> Column:
            start = F.get(offsets, index) + header_length
            end = F.get(offsets, index + 1) - len(TURN_END)
            is_new = index >= F.col("n_repeated")
            return F.when(
                is_target & is_new,
                F.struct(start.alias("start"), (end - start).alias("length")),
            )

        return F.array_compact(F.transform("turns.is_target", build_span))

    return F.aggregate(
        lengths,
        F.array(F.lit(0)),
        lambda acc, n: F.array_append(acc, _last(acc) + n),
        build_spans,
    )


def _last(values: Column) -> Column:
    return F.element_at(values, -1)


def _escape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    for raw, escaped in escapes:
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def _unescape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    return _escape(text, tuple((escaped, raw) for raw, escaped in reversed(escapes)))
