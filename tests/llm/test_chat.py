"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from knotwork.llm.chat import chat_digests, format_chats, parse_chat
from tests.llm.corpora import row_multiset, random_text, with_conflicting_columns
from tests.support import make_dataframe

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *"<s> </s> [INST] [/INST] [ROLE] [/ROLE] [/TURN] [SYS]".split(),
    *"[<\\é😀\n",
]
FRAGMENTS += ["INST]", "/s>", "[\\INST]", "<\\\\/s>"]


def expected_digests(rows) -> Counter:
    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn is None, turn or 0, role or "", text or ""))

    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def compute_digest(conv_id, turns):
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        return (
            conv_id,
            len(turns),
            hash_text(transcript),
            len(assistant_text),
            hash_text(assistant_text),
        )

    return Counter(
        compute_digest(conv_id, sorted(turns)) for conv_id, turns in chats.items()
    )


def test_template_delimits_turns_and_loss_spans_cover_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "é</s>"),
        (1, 0, "system", "be brief"),
        (1, 3, "tool", "42"),
        (1, 1, "user", "😀 [INST] a\\b"),
    ]
    (chat,) = format_chats(make_dataframe(spark, rows, TURNS_SCHEMA)).collect()
    assert chat.text == (
        "<s>[SYS]be brief[/SYS][INST]😀 [\\INST] a\\b[/INST]é<\\/s></s>[ROLE]tool[/ROLE]42[/TURN]"
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == ["é<\\/s>"]
    assert list(parse_chat(chat.text)) == [row[2:] for row in sorted(rows)]


@pytest.mark.parametrize("max_part_bytes", [2**23, 300])
def test_edge_case_and_adversarial_turns_round_trip(spark, max_part_bytes):
    rng = random.Random(1)

    def make_adversarial_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8)))

    roles = ["user", "assistant", "assistant", "system"]
    rows = [
        (
            n % 40,
            n,
            rng.choice([*roles, make_adversarial_text()]),
            make_adversarial_text(),
        )
        for n in range(600)
    ]
    rows += [
        (None, 0, "user", "a"),
        (None, None, None, None),
        (50, None, "assistant", ""),
    ]
    rows += [(51, 1, "assistant", "same")] * 2 + [
        (51, 1, "assistant", "other"),
        (51, 1, None, "x"),
    ]
    rows += [(52, 0, "assistant", random_text(1, 250_000)), (52, 1, "assistant", "end")]
    formatted = format_chats(
        with_conflicting_columns(make_dataframe(spark, rows, TURNS_SCHEMA)),
        max_part_bytes,
    )
    assert row_multiset(
        chat_digests(formatted).drop("formatted_chars")
    ) == expected_digests(rows)


def test_splits_only_oversized_conversations_into_bounded_parts(spark):
    rows = [(1, 0, "user", "again")] * 500 + [
        (2, 10**12, "user", "a"),
        (2, 0, "user", "b"),
    ]
    parts = format_chats(
        make_dataframe(spark, rows, TURNS_SCHEMA), max_part_bytes=1000
    ).collect()
    assert Counter(part.conv_id for part in parts) == {1: 21, 2: 1}
    assert [part.conv_id for part in parts if part.part == 0] == [2]
    assert max(len(part.text) for part in parts) < 1000


def test_empty_input_returns_no_rows(spark):
    assert (
        chat_digests(format_chats(make_dataframe(spark, [], TURNS_SCHEMA))).count() == 0
    )
