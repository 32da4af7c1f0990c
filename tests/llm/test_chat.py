"""Example-based and round-trip tests for chat formatting. All turns are synthetic."""

import hashlib
import re
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from payrel.llm.chat import (
    PartSize,
    format_chats,
    extract_loss_text,
    extend_spans_to_end_markers,
)
from payrel.llm.chat_digests import digest_chats
from payrel.llm.chat_template import CHATML, INSTRUCT, ChatTemplate
from payrel.workspace import literal_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_runs_no_python,
    generate_prose,
    with_extra_columns,
)
from tests.support import rows

CLASHING_COLUMNS = (
    "conversation unnumbered tie part is_whole weight serial at messages pieces".split()
)


def make_conversations(spark, turns):
    df = literal_rows(spark, turns, "conv_id long, turn long, role string, text string")
    return with_extra_columns(df, CLASHING_COLUMNS)


def adversarial_turns(template, n_turns=400):
    """Generate unordered turns with full, partial and escaped markers in their texts and roles."""
    rng = Random(3)
    partial_markers = [
        part
        for marker in template.markers
        for part in (marker[0], marker[1:], marker[:-1])
    ]
    fragments = [
        *template.markers,
        *partial_markers,
        "\\",
        "\\\\",
        "a",
        "\n",
        "é🙂",
        "$1",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        template.named[1],
        "",
        None,
    ]
    turns = [
        (
            rng.choice([*range(30), None]),
            rng.choice([*range(-2, 12), None]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(7))),
        )
        for _ in range(n_turns)
    ]
    edge_cases = [
        (40, i, "assistant", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(30_000)])
    ]
    return [*turns, *turns[:20], *edge_cases]


def group_turns_by_conversation(turns):
    """Return the ordered ``(role, text)`` pairs for each conversation ID."""
    normalized = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in turns
    ]
    normalized.sort(
        key=lambda t: (
            t[1] is None,
            t[1] or 0,
            t[2],
            hashlib.md5(t[3].encode()).digest(),
        )
    )
    return {
        conv_id: [turn[2:] for turn in normalized if turn[0] == conv_id]
        for conv_id, *_ in normalized
    }


def reference_digests(turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    return len(turns), digests[0], len(loss_text), digests[1]


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    turns = [
        (1, 4, "assistant", "b\\n"),
        (1, 0, "system", "Be brief."),
        (1, 3, "assistant", "é</s>"),
        (1, 1, "user", "[INST]"),
        (1, 2, "user", None),
        (1, 5, "tool", "<\\s>"),
    ]
    chats_df = format_chats(make_conversations(spark, turns))
    (chat,) = chats_df.collect()
    assert chat.text == (
        r"<s>[SYSTEM]Be brief.[/SYSTEM][INST][\INST][MORE][/INST]"
        r"[ANSWER]é<\/s>[MORE]b\n</s>[ROLE]tool[TEXT]<\\s>[/ROLE]"
    )
    assert [chat.text[start : start + length] for start, length in chat.loss_spans] == [
        r"é<\/s>",
        r"b\n",
    ]
    assert (chat.part, chat.is_whole, chat.n_messages) == (0, True, 4)
    assert_runs_no_python(digest_chats(chats_df))


@pytest.mark.parametrize("template", [INSTRUCT, CHATML], ids=["instruct", "chatml"])
def test_adversarial_turns_round_trip(spark, template):
    turns = adversarial_turns(template)
    text_col = col("text")
    chats_df = format_chats(
        make_conversations(spark, turns), template, ["assistant", "tool"]
    )
    parsed_chats = chats_df.select(
        "*",
        template.turns(text_col).alias("turns"),
        extract_loss_text(text_col, col("loss_spans"), template).alias("learned"),
    ).collect()

    expected = group_turns_by_conversation(turns)
    assert {
        chat.conv_id: list(map(tuple, chat.turns)) for chat in parsed_chats
    } == expected
    for chat in parsed_chats:
        conv_turns = expected[chat.conv_id]
        assert chat.learned == "".join(
            text for role, text in conv_turns if role in ("assistant", "tool")
        )
        assert chat.n_messages == len(list(groupby(role for role, _ in conv_turns)))
        assert (
            len(re.findall(re.escape(template.joiner), chat.text))
            == len(conv_turns) - chat.n_messages
        )


def test_splits_long_conversation_into_bounded_parts_without_data_loss(
    spark, monkeypatch
):
    monkeypatch.setattr("payrel.operators.joins.MIN_SHARE_ROWS", 20)
    hot_key_turns = [
        (7, i // 3, ("user", "assistant")[i % 2], generate_prose(i % 9, i))
        for i in range(600)
    ]
    turns = [
        *adversarial_turns(INSTRUCT, 100),
        *hot_key_turns,
        *[(None, None, "assistant", "same")] * 50,
    ]
    chats_df = format_chats(
        make_conversations(spark, turns), size=PartSize(text_bytes=400, turns=10)
    )

    sizes = rows(
        chats_df.select("conv_id", "is_whole", F.size(INSTRUCT.turns(col("text"))))
    )
    assert max(size for _, _, size in sizes) == 10
    assert {is_whole for conv_id, is_whole, _ in sizes if conv_id in (7, None)} == {
        False
    }
    assert any(is_whole for _, is_whole, _ in sizes)
    digests = rows(digest_chats(chats_df))
    expected = {
        conv_id: reference_digests(conv_turns)
        for conv_id, conv_turns in group_turns_by_conversation(turns).items()
    }
    assert len(digests) == len(expected)
    assert {row[0]: row[1:5] for row in digests} == expected


def test_empty_input_returns_no_rows(spark):
    assert rows(digest_chats(format_chats(make_conversations(spark, [])))) == []


@pytest.mark.parametrize(
    "user", [("User:", "</u>"), ("<<U>>", "</u>"), ("<s>", "</u>")]
)
def test_template_rejects_ambiguous_markers(user):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate("<s>", {"user": user}, ("<a>", "<b>", "<c>"), "<d>")


@pytest.mark.parametrize(
    ("template", "end"), [(INSTRUCT, "</s>"), (CHATML, "<|im_end|>")]
)
def test_loss_spans_can_include_end_markers(spark, template, end):
    base_turns = [
        ("user", "é🙂"),
        ("assistant", "a"),
        ("assistant", "b🙂"),
        ("user", "c"),
    ]
    turns = [(1, i, *turn) for i, turn in enumerate([*base_turns, ("assistant", None)])]
    chats_df = format_chats(
        make_conversations(spark, [*turns, (2, 0, "user", end)]), template
    )
    extended_spans = extend_spans_to_end_markers(
        col("text"), col("loss_spans"), template
    )
    span_texts = {
        conv_id: [text[start : start + length] for start, length in spans]
        for conv_id, text, spans in chats_df.select(
            "conv_id", "text", extended_spans
        ).collect()
    }
    assert span_texts == {1: ["a", f"b🙂{end}", end], 2: []}
