"""Build training examples from multi-speaker conversations, one per speaker perspective."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    isnull,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from turnout.llm.columns import running_totals, span
from turnout.llm.corpus import null_to_empty
from turnout.llm.workspace import materialize
from turnout.operators.skew import skew_safe_join
from turnout.session import get_shuffle_partitions

# ChatML special tokens.
START, END = "<|im_start|>", "<|im_end|>"

SYSTEM, UNKNOWN = "system", "unknown"

_TURN_SORT_COLUMNS = ["unnumbered", "turn", "speaker", "text"]


def rotate_perspectives(
    turns: DataFrame, speaker: str = "role", max_turns: int = 512
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    Other participants become named users; ``system`` is never a participant. ``turns`` must have
    ``conv_id``, ``turn``, ``text`` and the column named by ``speaker``. Returns ``conv_id``,
    ``part``, ``speaker``, ``n_turns``, ``text``, ``loss_spans`` and ``n_loss_chars``. The spans
    define the loss mask: end-exclusive code point ranges over each assistant text and its end token.

    Conversations are split into parts of at most ``max_turns`` turns. Every participant gets every
    part, with no spans if they do not speak in it, so their parts in order make up the full
    dialogue. Text is never truncated. Turns are deduplicated and sorted by turn number (nulls
    last), speaker and text. A null speaker becomes ``unknown``, null text becomes empty, and null
    ids form one conversation. Special tokens in a text or name are escaped with a space to prevent
    turn injection. Other columns are ignored, and empty input returns no rows.
    """
    name = regexp_replace(
        coalesce(col(speaker).cast("string"), lit(UNKNOWN)), r"\s", "_"
    )
    cleaned = turns.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        _escape_special_tokens(name).alias("speaker"),
        _escape_special_tokens(null_to_empty("text")).alias("text"),
    )
    views = _build_speaker_views(cleaned, max_turns)
    rendered = views.withColumn("messages", transform("turns", _render_message))
    masked = rendered.withColumn("loss_spans", _loss_spans(col("messages")))
    n_loss_chars = aggregate(
        "loss_spans", lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )
    return masked.select(
        "conv_id",
        "part",
        "speaker",
        size("turns").cast("long").alias("n_turns"),
        array_join("messages.text", "").alias("text"),
        "loss_spans",
        n_loss_chars.alias("n_loss_chars"),
    )


def _escape_special_tokens(text: Column) -> Column:
    return replace(text, lit("<|im_"), lit("< |im_"))


def _render_message(turn: Column) -> Column:
    """Render a turn with the row's ``speaker`` as the assistant, and count its loss characters."""
    is_assistant = turn["speaker"] == col("speaker")
    role = (
        when(is_assistant, "assistant")
        .when(turn["speaker"] == SYSTEM, SYSTEM)
        .otherwise(concat(lit("user name="), turn["speaker"]))
    )
    text = concat(lit(START), role, lit("\n"), turn["text"], lit(END + "\n"))
    n_loss_chars = when(is_assistant, length(turn["text"]) + len(END)).otherwise(0)
    return struct(text.alias("text"), n_loss_chars.alias("learned"))


def _loss_spans(messages: Column) -> Column:
    ends = running_totals(transform(messages, lambda message: length(message["text"])))
    spans = zip_with(
        messages, ends, lambda m, end: span(end - 1 - m["learned"], end - 1)
    )
    return F.filter(spans, lambda loss_span: loss_span["start"] < loss_span["end"])


def _build_speaker_views(turns: DataFrame, max_turns: int) -> DataFrame:
    """Return the ``turns`` of each ``part``, once per participating ``speaker``.

    Only conversations longer than ``max_turns`` incur the extra sort and join.
    """

    def group_by_part(df: DataFrame, part: Column) -> DataFrame:
        sorted_turns = sort_array(collect_set(struct(*_TURN_SORT_COLUMNS))).alias(
            "turns"
        )
        return df.withColumn("part", part).groupBy("conv_id", "part").agg(sorted_turns)

    def build_unsplit_views(df: DataFrame) -> DataFrame:
        speakers = array_remove(array_distinct("turns.speaker"), SYSTEM)
        return group_by_part(df, lit(0).cast("long")).withColumn(
            "speaker", explode(speakers)
        )

    hashed = turns.withColumn("tag", xxhash64("conv_id"))
    turn_counts = hashed.groupBy("tag").count()
    oversized = materialize(
        turn_counts.filter(col("count") > max_turns).select("tag"), "long-conversations"
    )
    if oversized.isEmpty():
        return build_unsplit_views(turns)

    numbered = _add_turn_positions(
        skew_safe_join(hashed, oversized, ["tag"], "left_semi").distinct()
    )
    parts = group_by_part(numbered, floor(col("position") / max_turns))
    # Wrap the id in a struct to make the join null-safe.
    join_key = struct("conv_id").alias("key")
    participants = (
        numbered.filter(col("speaker") != SYSTEM).select(join_key, "speaker").distinct()
    )
    split_views = skew_safe_join(
        parts.select("*", join_key), materialize(participants, "participants"), ["key"]
    )
    return build_unsplit_views(
        skew_safe_join(hashed, oversized, ["tag"], "left_anti")
    ).unionByName(split_views.drop("key"))


def _add_turn_positions(turns: DataFrame) -> DataFrame:
    """Add each turn's zero-based ``position`` in its conversation, which may span partitions."""
    partitioned = turns.repartitionByRange(
        get_shuffle_partitions(turns.sparkSession), "conv_id", *_TURN_SORT_COLUMNS
    )
    sliced = materialize(
        partitioned.withColumn("slice", struct("conv_id", spark_partition_id())),
        "turns",
    )
    running_count = F.sum("count").over(
        Window.partitionBy("slice.conv_id").orderBy("slice")
    )
    offsets = (
        sliced.groupBy("slice")
        .count()
        .select("slice", (running_count - col("count")).alias("first"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("slice").orderBy(*_TURN_SORT_COLUMNS)
    )
    return sliced.join(offsets, "slice").withColumn(
        "position", col("first") + row_number - 1
    )
