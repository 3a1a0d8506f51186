"""Convert chat logs to training text using only Spark SQL functions.

A service that logs the full history with every request stores each conversation many times, each
copy slightly longer. Training should use only conversations that are not a prefix of a longer one.

Each input row is a turn with an integer ``conv_id``, ``turn``, ``role`` and ``text``; other columns
are ignored. A null text is treated as empty and a null role as ``unknown``. Turns are ordered by
``turn`` (nulls first), with ties broken by role and text hash, and duplicate rows are dropped. Rows
with a null ``conv_id`` form one conversation. Empty input gives empty output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    floor,
    length,
    lit,
    nullif,
    replace,
    sha2,
    sort_array,
    struct,
    substring,
    when,
)

from coachyard.llm.tables import MAX_DOC_ID, text_digest, text_or_empty
from coachyard.operators.ordered import OrderedGroups

# Each rolling hash column is a sum of 32-bit words, so it cannot overflow a long.
_HASH_COLUMNS = ("lane_0", "lane_1", "lane_2", "lane_3")


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``begin``, role, newline, text, ``end``, newline."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"
    prompt_role: str = "user"

    def defuse(self, value: Column) -> Column:
        """Escape template markers in ``value`` by inserting a space, to prevent turn injection."""
        for marker in (self.begin, self.end):
            value = replace(value, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return value


CHATML = ChatTemplate()


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML, turns_per_row: int | None = None
) -> DataFrame:
    """Render the conversations that :func:`deduplicate_conversations` retains.

    Returns its columns plus ``part``, ``text`` and ``trained_spans``: the code-point ranges
    (``start`` inclusive, ``end`` exclusive) of the trained role's replies, including end markers.
    By default each conversation is one row, part 0. With ``turns_per_row``, a higher-numbered part
    starts at the next prompt after every ``turns_per_row`` turns, so no task or row has to hold a
    very long conversation in full.
    """
    ordered_turns = _deduplicate_and_order_turns(turns)
    retained = _drop_prefix_conversations(ordered_turns)
    join_keys = ["conv_id"]
    part = lit(0)
    if turns_per_row:
        prompt_position = when(col("role") == template.prompt_role, col("position"))
        ordered_turns = ordered_turns.with_greatest_before(last_prompt=prompt_position)
        part = floor(
            (coalesce(prompt_position, "last_prompt", lit(1)) - 1) / turns_per_row
        )
    if turns_per_row and ordered_turns.is_sliced:
        # Joining on conv_id alone would shuffle a huge conversation back into a single task.
        parts = expr(f"explode(sequence(0, int((n_turns - 1) DIV {turns_per_row})))")
        retained = retained.withColumn("part", parts)
        join_keys = ["conv_id", "part"]
    header = concat(lit(template.begin), template.defuse(col("role")), lit("\n"))
    rendered_turns = ordered_turns.rows.select(
        "conv_id",
        part.cast("int").alias("part"),
        "position",
        (col("role") == template.trained_role).alias("trained"),
        header.alias("header"),
        concat(template.defuse(col("text")), lit(template.end)).alias("body"),
    ).join(retained, join_keys)

    turn_text = concat("header", "body", lit("\n"))
    part_window = Window.partitionBy("conv_id", "part").orderBy("position")
    span_end = F.sum(length(turn_text)).over(part_window) - 1
    span = struct((span_end - length("body")).alias("start"), span_end.alias("end"))
    sorted_texts = sort_array(
        collect_list(struct("position", turn_text.alias("piece")))
    )
    return _restore_null_id(
        rendered_turns.withColumn("span", when(col("trained"), span))
        .groupBy("conv_id", "part", "n_turns", "n_copies")
        .agg(
            array_join(sorted_texts["piece"], "").alias("text"),
            sort_array(collect_list("span")).alias("trained_spans"),
        )
    )


def deduplicate_conversations(turns: DataFrame) -> DataFrame:
    """Drop duplicate conversations and those that are a prefix of a longer one.

    Returns ``conv_id``, ``n_turns`` and ``n_copies``. Roles and texts are compared exactly; turn
    numbers only determine the order. Among identical conversations, the lowest id is kept and
    ``n_copies`` counts them all. Conversations that diverge after a shared prefix are all kept.
    """
    return _restore_null_id(
        _drop_prefix_conversations(_deduplicate_and_order_turns(turns))
    )


def _restore_null_id(df: DataFrame) -> DataFrame:
    return df.withColumn("conv_id", nullif("conv_id", lit(MAX_DOC_ID)))


def _deduplicate_and_order_turns(turns: DataFrame) -> OrderedGroups:
    """Deduplicate turns and add each turn's 1-based ``position`` within its conversation.

    Duplicates are dropped inside the window and null ids are replaced with a sentinel, so that
    ordering, joining and rendering can share a single shuffle of the texts.
    """
    order_columns = ["turn", "role", "digest"]
    normalised_turns = turns.select(
        coalesce(col("conv_id").cast("long"), lit(MAX_DOC_ID)).alias("conv_id"),
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        text_or_empty().alias("text"),
    ).withColumn("digest", text_digest())
    return (
        OrderedGroups.of(
            normalised_turns, ["conv_id"], order_columns, gauge=turns.select("conv_id")
        )
        .with_previous(previous=struct(*order_columns))
        .where(~col("previous").eqNullSafe(struct(*order_columns)))
        .with_position("position")
    )


def _drop_prefix_conversations(ordered_turns: OrderedGroups) -> DataFrame:
    """Anti-join full conversation hashes against the hashes of all proper prefixes.

    A prefix's hash is the sum of its turn hashes, each of which includes the turn's position. It
    can therefore be computed as a running sum, even across the slices of a very long conversation.
    Both sides are deduplicated by hash before the join, so common prefixes do not cause skew.
    """
    turn_hash = sha2(concat_ws(" ", "position", F.hex("digest"), "role"), 256)
    hash_words = {
        name: conv(substring(turn_hash, 8 * index + 1, 8), 16, 10).cast("long")
        for index, name in enumerate(_HASH_COLUMNS)
    }
    prefix_hashes = (
        ordered_turns.with_sum_before(**hash_words)
        .rows.where("position > 1")
        .select(*_HASH_COLUMNS)
    )
    return (
        ordered_turns.rows.groupBy("conv_id")
        .agg(
            count("*").alias("n_turns"),
            *[F.sum(hash_words[name]).alias(name) for name in _HASH_COLUMNS],
        )
        .groupBy(*_HASH_COLUMNS)
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.min("n_turns").alias("n_turns"),
            count("*").alias("n_copies"),
        )
        .join(prefix_hashes.distinct(), list(_HASH_COLUMNS), "left_anti")
        .drop(*_HASH_COLUMNS)
    )
