"""Render a multi-party conversation once from each participant's perspective.

In each rendering, one speaker is the assistant and the others are named users. Only assistant turns
are trained on, so each participant's turn is a training target in exactly one rendering.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    floor,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.binding import let
from tallyhouse.llm.expressions import running_totals, sanitize_text
from tallyhouse.llm.frames import column
from tallyhouse.operators.joins import materialize_lookup
from tallyhouse.operators.ordered import earlier, running_sum
from tallyhouse.sources.scratch import materialize


class ChatFormat(NamedTuple):
    """Chat template and input column names.

    A turn renders as `opening`, the role, ` name=` plus the speaker (users only), a newline, the text
    and `closing`. The `system` speaker keeps the system role and gets no perspective. Each output row
    holds at most `part_turns` turns.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    system: str = "system"
    unknown: str = "unknown"
    part_turns: int = 1024
    conversation: str = "conv_id"
    turn: str = "turn"
    speaker: str = "role"
    text: str = "text"


def render_perspectives(
    turns_df: DataFrame, chat_format: ChatFormat = ChatFormat()
) -> DataFrame:
    """Return one row per conversation, `perspective` and `part`, with the rendered `text` and its `turns`.

    Each element of `turns` has the `speaker`, its `role`, the `start` and `end` code point offsets of
    its text and closing marker, and the loss mask `trained`. Use these offsets rather than searching
    for markers, which may also appear in the text. Most conversations fit in part 0; longer ones are
    split into consecutive parts so that no task has to hold an entire conversation.

    Turns are ordered by turn number (nulls last), then by speaker and text hash. Duplicate rows are
    dropped. Null text is treated as empty, and long text is never truncated. A null speaker renders as
    the user `unknown` and gets no perspective, so a conversation without named participants yields no
    rows, as does empty input. Null conversation ids form one conversation. Other columns are ignored.
    """
    turn_number = column(chat_format.turn)
    speaker = column(chat_format.speaker).cast("string")
    text = sanitize_text(chat_format.text)
    sort_key = struct(
        turn_number.isNull().alias("last"),
        turn_number.alias("number"),
        speaker.alias("speaker"),
        xxhash64(text).alias("hash"),
    )
    conversation_key = struct(column(chat_format.conversation).alias("id"))
    keyed_df = turns_df.select(
        conversation_key.alias("conversation"),
        sort_key.alias("place"),
        text.alias("text"),
    )
    part_lookup_df = _split_long_conversations(keyed_df, chat_format.part_turns)
    parts_df = (
        keyed_df.join(part_lookup_df, ["conversation", "place"], "left")
        .groupBy("conversation", coalesce("part", lit(0)).alias("part"))
        .agg(sort_array(collect_set(struct("place", "text"))).alias("spoken"))
    )
    # Collect speakers across a long conversation, since a participant may have no turns in some parts.
    participants_df = (
        part_lookup_df.select("conversation", "place.speaker")
        .filter(col("speaker") != chat_format.system)
        .distinct()
    )
    part_speakers = array_distinct(
        transform("spoken", lambda turn: turn["place"]["speaker"])
    )
    speakers = when(col("speaker").isNotNull(), array("speaker")).otherwise(
        part_speakers
    )
    perspectives_df = (
        parts_df.join(materialize_lookup(participants_df), "conversation", "left")
        .withColumn("perspective", explode(speakers))
        .filter(col("perspective") != chat_format.system)
        .withColumn(
            "messages",
            transform("spoken", lambda turn: _render_message(turn, chat_format)),
        )
    )
    rendered = transform(
        "messages",
        lambda turn: concat(turn["head"], turn["body"], lit(chat_format.separator)),
    )
    return perspectives_df.select(
        col("conversation.id").alias(chat_format.conversation),
        "perspective",
        "part",
        array_join(rendered, "").alias("text"),
        _message_spans(col("messages"), len(chat_format.separator)).alias("turns"),
    )


def _split_long_conversations(df: DataFrame, max_turns: int) -> DataFrame:
    """Assign a `part` to each turn of the conversations that have more than `max_turns` rows."""
    long_df = df.groupBy("conversation").count().filter(col("count") > max_turns)
    turn_keys_df = materialize(
        df.join(materialize_lookup(long_df), "conversation", "left_semi")
        .drop("text")
        .distinct()
    )
    ranked_df = earlier(
        turn_keys_df, ["conversation"], ["place"], rank=running_sum(lit(1))
    )
    return materialize_lookup(
        ranked_df.select(
            "conversation", "place", floor(col("rank") / max_turns).alias("part")
        )
    )


def _render_message(turn: Column, chat_format: ChatFormat) -> Column:
    speaker = turn["place"]["speaker"]
    role = (
        when(speaker == col("perspective"), "assistant")
        .when(speaker == chat_format.system, "system")
        .otherwise("user")
    )
    name = concat(
        lit(" name="),
        regexp_replace(coalesce(speaker, lit(chat_format.unknown)), r"\R", " "),
    )
    header = concat_ws(
        "", lit(chat_format.opening), role, when(role == "user", name), lit("\n")
    )
    body = concat(turn["text"], lit(chat_format.closing))
    return struct(
        speaker.alias("speaker"),
        role.alias("role"),
        header.alias("head"),
        body.alias("body"),
    )


def _message_spans(messages: Column, separator_len: int) -> Column:
    def build_spans(offsets: Column) -> Column:
        def build_span(message: Column, i: Column) -> Column:
            return struct(
                message["speaker"].alias("speaker"),
                message["role"].alias("role"),
                (offsets[i] + length(message["head"])).alias("start"),
                (offsets[i + 1] - separator_len).alias("end"),
                (message["role"] == "assistant").alias("trained"),
            )

        return transform(messages, build_span)

    lengths = transform(
        messages,
        lambda message: length(message["head"])
        + length(message["body"])
        + separator_len,
    )
    return let(running_totals(lengths), build_spans)
