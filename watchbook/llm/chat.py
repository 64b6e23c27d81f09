"""Render a dialogue once per participant, with that participant as the assistant.

Messages use the ChatML format. For the participant ``ann``::

    <|im_start|>user name=bob
    Hello.<|im_end|>
    <|im_start|>assistant
    Hi.<|im_end|>

The loss mask covers only the content and end marker of the assistant's messages.
Only built-in Spark functions are used. A dialogue that fits in one row needs a single shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    url_encode,
    when,
)

from watchbook.operators.skew import LookupTable
from watchbook.workspace import scratch_table

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

# A user named "assistant" would conflict with the role assigned to that speaker when rendering.
NEUTRAL_NAMES = MappingProxyType({"user": "speaker_1", "assistant": "speaker_2"})

_PERSPECTIVE_KEY = ("dialogue", "perspective")
_TURN_COLUMNS = ("turn", "speaker", "text")


def _turn_sort_order() -> list[Column]:
    return [asc_nulls_last(name) for name in _TURN_COLUMNS]


def _assign_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add a ``part`` column: the turn's index in its dialogue, integer-divided by ``part_turns``.

    Only long dialogues need indexing. Turns are numbered within sorted range partitions and offset
    by the cumulative partition counts, so no task has to hold an entire long dialogue.
    """
    turn_counts = turns.groupBy("conv_id").count()
    long_dialogues = LookupTable(
        turn_counts.filter(col("count") > part_turns).drop("count"), ["conv_id"]
    )
    single_part_turns = long_dialogues.onto(turns, "left_anti").selectExpr(
        "*", "0L AS part"
    )
    if long_dialogues.is_empty():
        return single_part_turns
    ordered = (
        long_dialogues.onto(turns, "left_semi")
        .distinct()
        .orderBy("conv_id", *_turn_sort_order())
    )
    index_columns = {
        "range": spark_partition_id(),
        "number": monotonically_increasing_id(),
    }
    indexed = scratch_table(ordered.withColumns(index_columns))
    range_key = ["conv_id", "range"]
    range_stats = indexed.groupBy(*range_key).agg(
        count("*").alias("n"), F.max("number").alias("last")
    )
    running_count = F.sum("n").over(Window.partitionBy("conv_id").orderBy("range"))
    offsets = LookupTable(
        range_stats.select(
            *range_key, (running_count - 1 - col("last")).alias("shift")
        ),
        range_key,
    )
    part_expr = f"(number + shift) DIV {part_turns} AS part"
    return single_part_turns.unionByName(
        offsets.onto(indexed).selectExpr(*turns.columns, part_expr)
    )


def _display_name(names: Mapping[str, str]) -> Column:
    name = url_encode("speaker")
    for speaker, alias in names.items():
        name = when(col("speaker") == speaker, alias).otherwise(name)
    return name


def expand_turns_by_perspective(
    turns: DataFrame,
    speaker_column: str = "role",
    names: Mapping[str, str] = NEUTRAL_NAMES,
    part_turns: int = 1024,
) -> DataFrame:
    """Return one row per turn and participant; see :func:`render_perspectives` for the rules.

    Each row has the turn's ``role``, ``name`` and rendered ``message``. The participant's own turns
    also have a ``loss_span`` that locates their content within the rendered dialogue.
    """
    speaker = coalesce(
        nullif(col(speaker_column).cast("string"), lit("")), lit(UNKNOWN_SPEAKER)
    )
    normalized = turns.select(
        "conv_id", "turn", speaker.alias("speaker"), expr("nvl(text, '') AS text")
    )
    # Use one struct key for all steps, or Spark would fold a constant column out of some partitionings.
    dialogue_key = struct("conv_id", "part").alias("dialogue")
    deduplicated = (
        _assign_parts(normalized, part_turns)
        .select(dialogue_key, *_TURN_COLUMNS)
        .repartition("dialogue")
        .distinct()
    )

    is_system = col("speaker") == SYSTEM
    is_assistant = col("speaker") == col("perspective")
    dialogue_window = Window.partitionBy("dialogue")
    speakers = collect_set(when(~is_system, col("speaker"))).over(dialogue_window)
    exploded = deduplicated.withColumn("speakers", speakers).withColumn(
        "perspective", explode("speakers")
    )
    with_roles = exploded.select(
        *_PERSPECTIVE_KEY,
        *_TURN_COLUMNS,
        when(is_system, SYSTEM)
        .when(is_assistant, "assistant")
        .otherwise("user")
        .alias("role"),
        when(~is_system & ~is_assistant, _display_name(names)).alias("name"),
        regexp_replace("text", r"<\|(im_start|im_end)\|>", "<| $1 |>").alias("content"),
    )

    header = concat_ws(" name=", concat(lit(START), "role"), "name")
    message = concat(header, lit("\n"), "content", lit(END + "\n"))
    perspective_window = Window.partitionBy(*_PERSPECTIVE_KEY).orderBy(
        *_turn_sort_order()
    )
    end = (
        F.sum(length("message")).over(
            perspective_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        - 1
    )
    span = struct((end - length("content") - len(END)).alias("start"), end.alias("end"))
    return with_roles.withColumn("message", message).select(
        *_PERSPECTIVE_KEY,
        row_number().over(perspective_window).alias("position"),
        "turn",
        "role",
        "name",
        "message",
        when(is_assistant, span).alias("loss_span"),
    )


def render_perspectives(
    turns: DataFrame,
    speaker_column: str = "role",
    names: Mapping[str, str] = NEUTRAL_NAMES,
    part_turns: int = 1024,
) -> DataFrame:
    """Render ``turns`` (``conv_id``, ``turn``, ``text`` and the ``speaker_column``) per participant.

    Each row has the participant as ``perspective``, the rendered ``text``, ``n_turns``, a
    ``turn_mask`` of the participant's own turns, and ``loss_spans`` as zero-based, end-exclusive
    code point offsets. The ``system`` speaker keeps its role and has no perspective, so system-only
    dialogues produce no rows. Other speakers are mapped through ``names``, or else URL-encoded.

    Null or empty speakers become ``unknown``, and null text becomes an empty string. ChatML markers
    in the text are escaped with spaces to prevent turn injection. Ties on turn number are broken by
    speaker and text, and turns that match on all three are deduplicated. Other columns are ignored.

    Turn numbers are used only for ordering, with nulls last. Turns with a null ``conv_id`` form one
    dialogue. Dialogues are split into chunks of ``part_turns`` consecutive turns, identified by a
    zero-based ``part``. Each part produces one row per participant who speaks in it.
    """
    message = struct("position", "message", "loss_span")
    dialogues = (
        expand_turns_by_perspective(turns, speaker_column, names, part_turns)
        .groupBy(*_PERSPECTIVE_KEY)
        .agg(sort_array(collect_list(message)).alias("turns"))
    )
    return dialogues.selectExpr(
        "dialogue.*",
        "perspective",
        "array_join(turns.message, '') AS text",
        "size(turns) AS n_turns",
        "transform(turns, turn -> turn.loss_span IS NOT NULL) AS turn_mask",
        "array_compact(turns.loss_span) AS loss_spans",
    )
