"""Format conversations as training texts, with the spans that count towards the loss.

Formatting uses only Spark expressions: a conversation's turns are collected and sorted, consecutive
turns with the same role are merged into a message, and the messages are wrapped in their markers
and concatenated. The texts are shuffled once.

To limit row size, conversations are split at turn boundaries into *parts* of bounded size. Each
part is a self-contained chat, and nearly every conversation has just one.
"""

from collections.abc import Collection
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
    collect_list,
    concat,
    expr,
    flatten,
    greatest,
    isnull,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from payrel.llm.chat_template import INSTRUCT, ChatTemplate
from payrel.llm.texts import text_or_empty
from payrel.operators.joins import SaltedJoin, shortlist
from payrel.operators.ordering import ordered_groups
from payrel.workspace import stage_to_parquet

_SORT_COLUMNS = ("unnumbered", "turn", "role", "tie")
_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, length: int>>"


@dataclass(frozen=True)
class PartSize:
    """Size limits for a part, which holds the turns that start in the same ``text_bytes`` range.

    Short turns are given a minimum weight, so that a part has at most ``turns`` turns.
    """

    text_bytes: int = 2 * 2**20
    turns: int = 1024

    def weight(self, text: Column) -> Column:
        """Return the number of bytes that a turn counts towards the part size."""
        min_weight = -(-self.text_bytes // self.turns)
        return greatest(octet_length(text).cast("long"), lit(min_weight))


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    loss_roles: Collection[str] = ("assistant",),
    size: PartSize = PartSize(),
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as chats with loss spans.

    Returns ``conv_id, part, is_whole, text, loss_spans, n_messages``. ``part`` orders a
    conversation's rows, and ``is_whole`` marks an unsplit conversation. ``loss_spans`` covers the
    escaped text of each turn whose role is in ``loss_roles``, in zero-based code point offsets.
    ``template.turns`` recovers the turns, including those that were merged into one message.

    A null text or role is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Null turn numbers sort last. Ties are broken by role and then by the text's MD5, and duplicate
    rows are kept. A turn is never split, however long. Empty input returns no rows, and other
    columns are ignored.
    """
    normalised_df = turns.select(
        struct("conv_id").alias("conversation"),
        isnull("turn").alias("unnumbered"),
        zeroifnull("turn").alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    parts = _with_tiebreaker(_with_parts(normalised_df, size)).groupBy(
        "conversation", "part", "is_whole"
    )
    sorted_turns = sort_array(collect_list(struct(*_SORT_COLUMNS, "text")))
    messages_df = parts.agg(_merged(sorted_turns).alias("messages"))
    rendered_df = messages_df.withColumn(
        "pieces", _render_segments(col("messages"), template, loss_roles)
    )
    return rendered_df.select(
        "conversation.conv_id",
        "part",
        "is_whole",
        array_join("pieces.text", "").alias("text"),
        _compute_loss_spans(col("pieces")).alias("loss_spans"),
        F.size("messages").alias("n_messages"),
    )


def extract_loss_text(
    chat: Column, loss_spans: Column, template: ChatTemplate = INSTRUCT
) -> Column:
    """Return the text in a formatted chat's loss spans, unescaped and concatenated."""
    texts = transform(
        loss_spans, lambda span: chat.substr(span["start"] + 1, span["length"])
    )
    return array_join(transform(texts, template.unescape), "")


def extend_spans_to_end_markers(
    chat: Column, loss_spans: Column, template: ChatTemplate = INSTRUCT
) -> Column:
    """Extend each loss span to include an end-of-message marker that immediately follows it.

    A model trained on these spans learns when to stop. For merged turns only the last span is
    extended; if that turn is empty, the span covers just the marker. Null spans stay null.
    """
    end_markers = template.closers

    def extend_span(span: Column) -> Column:
        next_pos = span["start"] + span["length"] + 1
        marker_lengths = (
            when(chat.substr(next_pos, lit(len(end))) == end, len(end))
            for end in end_markers
        )
        return span.withField(
            "length", span["length"] + coalesce(*marker_lengths, lit(0))
        )

    return transform(loss_spans, extend_span)


def _with_tiebreaker(df: DataFrame) -> DataFrame:
    return df.withColumn("tie", md5("text"))


def _with_parts(df: DataFrame, size: PartSize) -> DataFrame:
    """Add ``part`` and ``is_whole``. Conversations within the size limit skip the running sum."""
    weight = size.weight(col("text"))
    weights = df.groupBy("conversation").agg(F.sum(weight).alias("weight"))
    long_conversations = shortlist(weights.where(col("weight") > size.text_bytes))
    unsplit_columns = {"part": lit(0).cast("long"), "is_whole": lit(True)}
    if long_conversations.isEmpty():
        return df.withColumns(unsplit_columns)

    joined_df = SaltedJoin(df, ["conversation"]).attach(long_conversations)
    short_df = (
        joined_df.where("weight IS NULL").drop("weight").withColumns(unsplit_columns)
    )
    row_id = monotonically_increasing_id()
    long_df = stage_to_parquet(
        _with_tiebreaker(joined_df.where("weight IS NOT NULL")).withColumn(
            "serial", row_id
        )
    )
    with_offsets = ordered_groups(
        long_df, ["conversation"], [*_SORT_COLUMNS, "serial"]
    ).with_sums_before(at=weight)
    split_columns = {"part": expr(f"at DIV {size.text_bytes}"), "is_whole": lit(False)}
    return short_df.union(
        with_offsets.rows.withColumns(split_columns).select(short_df.columns)
    )


def _merged(turns: Column) -> Column:
    """Merge consecutive turns with the same role into messages of ``role`` and ``texts``."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        extended = last.withField("texts", array_append(last["texts"], turn["text"]))
        new_message = struct(
            turn["role"].alias("role"), array(turn["text"]).alias("texts")
        )
        preceding = F.slice(messages, 1, F.size(messages) - 1)
        when_same_role = when(
            last["role"] == turn["role"], concat(preceding, array(extended))
        )
        return when_same_role.otherwise(concat(messages, array(new_message)))

    return aggregate(turns, array().cast(_MESSAGES_TYPE), append_turn)


def _render_segments(
    messages: Column, template: ChatTemplate, loss_roles: Collection[str]
) -> Column:
    """Return a chat's markers and escaped texts in order, as ``text, is_learned`` structs."""

    def make_segment(text: Column, is_learned: Column = lit(False)) -> Column:
        return struct(text.alias("text"), is_learned.alias("is_learned"))

    def render_message(message: Column) -> Column:
        role = message["role"]

        def render_turn(text: Column, index: Column) -> Column:
            prefix = when(index == 0, template.opening(role)).otherwise(template.joiner)
            return array(
                make_segment(prefix),
                make_segment(template.escape(text), role.isin(*loss_roles)),
            )

        turn_segments = flatten(transform(message["texts"], render_turn))
        return concat(turn_segments, array(make_segment(template.closing(role))))

    start = array(make_segment(lit(template.start)))
    return concat(start, flatten(transform(messages, render_message)))


def _compute_loss_spans(segments: Column) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("at"), spans.alias("spans"))

    def add_segment(acc: Column, segment: Column) -> Column:
        length = F.length(segment["text"])
        span = array(struct(acc["at"].alias("start"), length.alias("length")))
        spans = when(segment["is_learned"], concat(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return make_state(acc["at"] + length, spans)

    return aggregate(
        segments, make_state(lit(0), array().cast(_SPANS_TYPE)), add_segment
    )["spans"]
