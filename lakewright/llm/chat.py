"""Format conversations as training text with a loss mask, using a chat template and only native Spark expressions."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    lag,
    lead,
    lit,
    min_by,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    when,
    zip_with,
)

START = "<start>"

# Conversations are partitioned into blocks of this many turn numbers so that a long one cannot overload a task.
TURNS_PER_BLOCK = 64


def _default_transitions() -> dict[str, tuple[str, ...]]:
    return {
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``opening``, role, ``after_role``, text, ``closing``.

    ``transitions`` defines a state machine that maps ``START`` or the previous role to the roles allowed next.
    A conversation must end in one of ``final_states``. Text from ``loss_roles`` contributes to the training loss,
    as do their closing delimiters if ``loss_on_closing`` is set.

    Any ``control_strings`` in the text are escaped with a backslash after their first character, and existing
    backslashes are doubled. This prevents content from injecting turn delimiters and is reversed by ``unescape``.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    control_strings: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>")
    transitions: Mapping[str, tuple[str, ...]] = field(
        default_factory=_default_transitions
    )
    final_states: tuple[str, ...] = ("assistant",)
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_closing: bool = False

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        if not (
            self.opening.startswith(self.control_strings)
            and self.closing.startswith(self.control_strings)
        ):
            raise ValueError(
                "the opening and the closing must each start with a control string"
            )
        if self.after_role[:1] in ("", "\\"):
            raise ValueError("something other than a backslash must follow the role")

    def escaped(self, text: Column, extra_chars: str = "") -> Column:
        """``text`` without control strings, and with a backslash before each character among ``also``."""
        control_patterns = [
            f"(?<={_escape_regex(control[0])})(?={_escape_regex(control[1:])})"
            for control in self.control_strings
        ]
        return regexp_replace(
            text,
            "|".join(
                [f"(?=[{_escape_regex(chr(92) + extra_chars)}])", *control_patterns]
            ),
            r"\\",
        )

    def parsed(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``(role, text)`` structs."""
        role_delimiter = _escape_regex(self.after_role[0])
        role_pattern = rf"((?:[^\\{role_delimiter}]++|\\.)*+)"
        turn_pattern = lit(
            f"(?s){_escape_regex(self.opening)}{role_pattern}{_escape_regex(self.after_role)}(.*?){_escape_regex(self.closing)}"
        )
        return zip_with(
            regexp_extract_all(formatted, turn_pattern, 1),
            regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: struct(
                unescape(role).alias("role"), unescape(text).alias("text")
            ),
        )


def _escape_regex(text: str) -> str:
    """Escape ``text`` for use as a literal in a Java regex."""
    return re.sub(r"[^A-Za-z0-9]", lambda match: f"\\x{{{ord(match[0]):x}}}", text)


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _add_turn_positions(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position`` in its conversation, the preceding ``state`` and an ``is_last`` flag.

    The conversation-level window uses only each block's size and last role, so text stays partitioned by block.
    """
    df = turns.select(
        "conv_id",
        col("turn").cast("bigint").alias("turn"),
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in ("role", "text")
        ),
    ).withColumn(
        "block", struct("conv_id", expr(f"turn div {TURNS_PER_BLOCK}").alias("number"))
    )
    df = df.drop("conv_id")

    conversation_window = Window.partitionBy("block.conv_id").orderBy(
        asc_nulls_last("block.number")
    )
    blocks = df.groupBy("block").agg(
        count("*").alias("size"), F.max(struct("turn", "role")).alias("last")
    )
    blocks = blocks.select(
        "block",
        "size",
        (F.sum("size").over(conversation_window) - col("size")).alias("n_before"),
        lag("last.role", 1, START).over(conversation_window).alias("first_state"),
        lead("size").over(conversation_window).isNull().alias("is_last_block"),
    )
    block_window = Window.partitionBy("block").orderBy("turn", "role", "text")
    df = df.withColumns(
        {
            "number": row_number().over(block_window),
            "state": lag("role").over(block_window),
        }
    )
    return df.join(blocks, "block").select(
        "block.conv_id",
        "role",
        "text",
        "block",
        (col("is_last_block") & (col("n_before") == 0)).alias("is_only_block"),
        (col("n_before") + col("number") - 1).alias("position"),
        coalesce("state", "first_state").alias("state"),
        (col("is_last_block") & (col("number") == col("size"))).alias("is_last"),
    )


def _add_segments_and_violations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    role, position = col("role"), col("position")
    is_valid_transition = lit(False)
    for state, next_roles in template.transitions.items():
        in_state = (position == 0) if state == START else (col("state") == state)
        is_valid_transition |= in_state & role.isin(*next_roles)
    violation = (
        when(
            ~role.isin(sorted(set().union(*template.transitions.values()))),
            "unknown_role",
        )
        .when(~is_valid_transition, "out_of_order")
        .when(col("is_last") & ~role.isin(*template.final_states), "unfinished")
    )
    is_loss_role = role.isin(*template.loss_roles)
    escaped_role = template.escaped(role, template.after_role[0])
    header = concat(lit(template.opening), escaped_role, lit(template.after_role))
    segments = [
        (header, lit(False)),
        (template.escaped(col("text")), is_loss_role),
        (lit(template.closing), is_loss_role & lit(template.loss_on_closing)),
    ]
    segment_array = array(
        *(struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
    )
    return _add_turn_positions(turns).withColumns(
        {"violation": violation, "segments": segment_array}
    )


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each row of ``conv_id``, ``turn``, ``role`` and ``text``, ignoring other columns. The output has:

    - ``conv_id``, ``position`` (0-based) and ``role``.
    - ``violation``: ``unknown_role``, ``out_of_order``, ``unfinished`` (last turn not in a final state), or null.
    - ``segments``: the header, escaped text and closing delimiter, each a struct of ``text`` and a ``loss`` flag.

    Out-of-order turns are still formatted, and the state machine continues from their role. A null role or text is
    treated as empty. Rows with a null ``conv_id`` form one conversation, and null turn numbers sort last. Ties are
    broken by role and text, and duplicate rows are kept. Text is never truncated, and empty input returns no rows.
    """
    return _add_segments_and_violations(turns, template).select(
        "conv_id", "position", "role", "violation", "segments"
    )


def collect_in_turn_order(value: Column) -> Column:
    """Aggregate ``value`` over formatted turns into an array ordered by ``position``."""
    return sort_array(collect_list(struct("position", value.alias("value"))))["value"]


def aggregate_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    turn_columns: Mapping[str, Column],
    *aggregations: Column,
) -> DataFrame:
    """Return one row per conversation with ``conv_id``, the ``aggregations`` and the first ``violation``.

    Aggregations may use the columns from ``format_turns`` and the derived ``turn_columns``. Only multi-block
    conversations need a second shuffle, which is limited to their partial aggregates.
    """
    first_violation = min_by(
        "violation", when(col("violation").isNotNull(), col("position"))
    )
    aggregations = *aggregations, first_violation.alias("violation")
    formatted = _add_segments_and_violations(turns, template).withColumns(
        dict(turn_columns)
    )
    single_block = formatted.filter("is_only_block").groupBy("block").agg(*aggregations)
    multi_block = (
        formatted.filter("NOT is_only_block").groupBy("conv_id").agg(*aggregations)
    )
    return single_block.select("block.conv_id", *multi_block.columns[1:]).union(
        multi_block
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one row per conversation with its ``formatted`` text, ``segments`` and first ``violation``.

    Only multi-block conversations need a second shuffle. Each conversation must fit in a single row, so use
    ``format_turns`` for conversations that exceed a task's memory.
    """
    segments = flatten(collect_in_turn_order(col("segments"))).alias("segments")
    aggregated = aggregate_conversations(turns, template, {}, segments)
    return aggregated.select(
        "conv_id",
        array_join("segments.text", "").alias("formatted"),
        "segments",
        "violation",
    )
