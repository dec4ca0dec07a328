"""Chat formatting that turns one dialogue into a training example for each of its participants."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from cartlake.llm.columns import text_or_empty
from cartlake.plans.lineage import materialize_counting
from cartlake.plans.sequences import add_prefix_sum
from cartlake.plans.shapes import (
    broadcast_if_small,
    skew_join_aggregate,
    with_expensive_column,
)

_TURN_ORDER = ("lacks_turn", "turn", "speaker", "text")


@dataclass(frozen=True)
class ChatFormat:
    """Chat template settings.

    A turn is rendered as `start`, the role, the name (for users), a newline, the text, `end` and a newline. Dialogues
    are split on turn boundaries into parts of about `part_chars` characters and at most `part_turns` turns.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system_speaker: str = "system"
    unknown_name: str = "unknown"
    part_chars: int = 1 << 20
    part_turns: int = 512


def rotate_perspectives(
    turns: DataFrame,
    chat_format: ChatFormat = ChatFormat(),
    id_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "speaker",
    text_col: str = "text",
) -> DataFrame:
    """Render each dialogue once per participant, with that participant as the assistant and the rest as named users.

    Returns conv_id, perspective (the participant), part, messages (role, name, content), text, loss_spans,
    n_trained_chars and repeats_opening. Loss spans are zero-based (start, end) code point offsets covering the
    assistant's texts and their end markers; everything else is masked. In ascending order, the parts of a perspective
    cover the whole dialogue. Most dialogues have a single part, and a task never holds more than one part, regardless
    of dialogue length. If a dialogue starts with a system turn, that turn is prepended to every later part, which is
    flagged with `repeats_opening`.

    System turns keep the system role. A turn with a null speaker is attributed to an unknown user, who gets no
    perspective, and a dialogue without participants yields no rows. Null text is treated as empty, and null ids are
    grouped into one dialogue. Null turn numbers sort last, ties are broken by speaker and text, and duplicate rows
    are dropped. A space is inserted into any marker found in a text or name to prevent turn injection. Long turns are
    never split. Other columns are ignored, and empty input yields empty output.
    """
    normalized_turns = turns.select(
        struct(col(id_col).alias("id")).alias("dialogue"),
        col(turn_col).isNull().alias("lacks_turn"),
        col(turn_col).alias("turn"),
        col(speaker_col).cast("string").alias("speaker"),
        text_or_empty(text_col).alias("text"),
    )
    parts = _split_by_participant(normalized_turns, chat_format)
    parts = parts.withColumn(
        "messages", transform("turns", lambda turn: _build_message(turn, chat_format))
    )
    parts = with_expensive_column(
        parts, "loss_spans", _loss_spans(col("messages"), chat_format)
    )
    rendered = transform(
        "messages", lambda message: concat(*_pieces(message, chat_format), lit("\n"))
    )
    n_trained_chars = aggregate(
        "loss_spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return parts.select(
        col("dialogue.id").alias("conv_id"),
        "perspective",
        "part",
        "messages",
        array_join(rendered, "").alias("text"),
        "loss_spans",
        n_trained_chars.alias("n_trained_chars"),
        "repeats_opening",
    )


def _split_by_participant(turns: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Split dialogues into parts and emit each part once per participant.

    Returns dialogue, part, turns, perspective and repeats_opening. Only multi-part dialogues require a sort.
    """
    min_turn_weight = -(-chat_format.part_chars // chat_format.part_turns)
    turn_weight = least(
        greatest(length("text"), lit(min_turn_weight)), lit(chat_format.part_chars)
    )
    turns = turns.withColumn("load", turn_weight)
    dialogue_weights = turns.groupBy("dialogue").agg(F.sum("load").alias("load"))
    long_ids, long_count = materialize_counting(
        dialogue_weights.filter(col("load") > chat_format.part_chars).select("dialogue")
    )
    long_ids = broadcast_if_small(long_ids, long_count)
    sorted_turns = sort_array(collect_set(struct(*_TURN_ORDER))).alias("turns")
    participant = nullif(col("speaker"), lit(chat_format.system_speaker))

    short_dialogues = turns.join(long_ids, "dialogue", "left_anti").groupBy(
        "dialogue", lit(0).cast("long").alias("part")
    )
    short_dialogues = short_dialogues.agg(
        sorted_turns, explode(collect_set(participant)).alias("perspective")
    )
    short_dialogues = short_dialogues.withColumn("repeats_opening", lit(False))
    if not long_count:
        return short_dialogues
    long_dialogues = turns.join(long_ids, "dialogue", "left_semi").distinct()
    long_dialogues = add_prefix_sum(
        long_dialogues, ["dialogue"], _TURN_ORDER, "load", "before"
    )
    participants = (
        long_dialogues.select("dialogue", participant.alias("perspective"))
        .dropna()
        .distinct()
    )
    system_prompts = long_dialogues.filter(
        (col("before") == 0) & (col("speaker") == chat_format.system_speaker)
    )
    system_prompts = system_prompts.select(
        "dialogue", struct(*_TURN_ORDER).alias("opening")
    )
    long_dialogues = long_dialogues.groupBy(
        "dialogue", expr(f"before DIV {chat_format.part_chars}").alias("part")
    ).agg(sorted_turns)
    long_dialogues = skew_join_aggregate(
        long_dialogues,
        participants.join(system_prompts, "dialogue", "left"),
        ["dialogue"],
    )
    long_dialogues = long_dialogues.withColumn(
        "repeats_opening", expr("part > 0 AND opening IS NOT NULL")
    )
    long_dialogues = long_dialogues.withColumn(
        "turns", expr("IF(repeats_opening, array_prepend(turns, opening), turns)")
    ).drop("opening")
    return short_dialogues.unionByName(long_dialogues)


def _build_message(turn: Column, chat_format: ChatFormat) -> Column:
    speaker = turn["speaker"]
    role = when(speaker == col("perspective"), "assistant")
    role = role.when(speaker == chat_format.system_speaker, "system").otherwise("user")
    name = regexp_replace(coalesce(speaker, lit(chat_format.unknown_name)), r"\s+", " ")
    return struct(
        role.alias("role"),
        when(role == "user", _sanitize_special_tokens(name, chat_format)).alias("name"),
        _sanitize_special_tokens(turn["text"], chat_format).alias("content"),
    )


def _sanitize_special_tokens(text: Column, chat_format: ChatFormat) -> Column:
    for marker in (chat_format.start, chat_format.end):
        text = replace(text, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
    return text


def _pieces(message: Column, chat_format: ChatFormat) -> tuple[Column, Column]:
    """Return a message's rendered header and body. The header is always masked from the loss."""
    header = concat(
        lit(chat_format.start),
        concat_ws(" name=", message["role"], message["name"]),
        lit("\n"),
    )
    return header, concat(message["content"], lit(chat_format.end))


def _loss_spans(messages: Column, chat_format: ChatFormat) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        header, body = _pieces(message, chat_format)
        start = acc["length"] + length(header)
        end = start + length(body)
        appended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["role"] == "assistant", appended_spans).otherwise(
            acc["spans"]
        )
        return struct((end + 1).alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    return aggregate(
        messages,
        struct(lit(0).alias("length"), empty_spans.alias("spans")),
        accumulate_spans,
    )["spans"]
