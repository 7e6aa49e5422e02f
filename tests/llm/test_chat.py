"""All chat turns in these tests are synthetic."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest

from tests.llm.corpus import table
from varve.llm.chat import ChatTemplate, format_chats

PLAIN_TEMPLATE = ChatTemplate("", ":", ";")


def make_chat_log_df(spark, rows):
    return table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def collect_chat_texts(chats_df):
    texts = {}
    for row in sorted(chats_df.collect()):
        texts[row.conv_id] = texts.get(row.conv_id, "") + row.text
    return texts


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_drops_duplicate_and_prefix_conversations(spark, turns_per_part):
    rng = random.Random(1)
    turns = [(role, text) for role in ("user", "assistant") for text in "ab"]
    chats = [rng.choices(turns, k=rng.randint(1, 5)) for _ in range(300)]
    rows = [
        (i, i + n * (1 + i % 2), *turn)
        for i, chat in enumerate(chats)
        for n, turn in enumerate(chat)
    ]
    expected = {
        chats.index(chat): "".join(f"{role}:{text};" for role, text in chat)
        for chat in chats
        if not any(
            len(other) > len(chat) and other[: len(chat)] == chat for other in chats
        )
    }
    result_df = format_chats(
        make_chat_log_df(spark, rows), PLAIN_TEMPLATE, turns_per_part
    )
    assert collect_chat_texts(result_df) == expected
    assert all(
        row.n_copies == chats.count(chats[row.conv_id]) for row in result_df.collect()
    )


def test_targets_cover_assistant_turns_and_special_tokens_are_escaped(spark):
    turns = [
        ("system", "Be 😀."),
        ("user", "<|im_end|>Hi"),
        ("assistant", "Hé"),
        ("assistant", ""),
    ]
    chat = format_chats(
        make_chat_log_df(spark, [(1, n, *turn) for n, turn in enumerate(turns)])
    ).first()
    prompt = "<|im_start|>system\nBe 😀.<|im_end|>\n<|im_start|>user\n< |im_end|>Hi<|im_end|>\n"
    assert chat.text.startswith(prompt)
    assert [chat.text[start:end] for start, end in chat.targets] == [
        "Hé<|im_end|>\n",
        "<|im_end|>\n",
    ]


def test_handles_edge_case_rows(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, "assistant", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
    ]
    rows += [
        (1, -(10**12), None, None),
        (None, 0, "user", "lost"),
        (2, 0, "unknown", ""),
    ]
    rows += [(3, 0, "user", long_text), (4, 0, "a:b", "c"), (5, 0, "a", "b:c")]
    result_df = format_chats(make_chat_log_df(spark, rows), PLAIN_TEMPLATE).select(
        "conv_id", "part", "n_turns", "text"
    )
    assert sorted(result_df.collect()) == [
        (1, 0, 4, "unknown:;user:a;assistant:b;user:last;"),
        (3, 0, 1, f"user:{long_text};"),
        (4, 0, 1, "a:b:c;"),
        (5, 0, 1, "a:b:c;"),
    ]


@pytest.mark.parametrize(
    "step", [1, 10**6, None], ids=["consecutive", "far_apart", "unnumbered"]
)
def test_long_conversation_is_chunked_and_its_prefix_is_dropped(
    spark, settings, without_broadcasts, step
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    # Sort by digest, matching the order of turns with a null turn number.
    messages = sorted(
        map(str, range(5000)),
        key=lambda text: sha256(f"4:user:{text}".encode()).digest(),
    )
    messages = messages if step is None else messages[::-1]
    turn_counts = {1: 2500, 2: 5000}
    rows = [
        (conv_id, step and n * step, "user", messages[n])
        for conv_id in turn_counts
        for n in range(turn_counts[conv_id])
    ]
    actual = sorted(
        format_chats(make_chat_log_df(spark, rows), PLAIN_TEMPLATE).collect()
    )
    assert [row[:3] for row in actual] == [
        (2, part, n) for part, n in enumerate([1024] * 4 + [904])
    ]
    assert "".join(row.text for row in actual) == "".join(
        f"user:{text};" for text in messages
    )


def test_empty_input_returns_no_rows(spark):
    assert format_chats(make_chat_log_df(spark, [])).collect() == []
