"""Chat windows against the turns they were made from. All chats here are made up."""

import random
from collections import defaultdict

import pytest

from slicewise.llm.chat_windows import (
    TEXT_START,
    TURN_END,
    TURN_START,
    chat_digests,
    format_windows,
    read_windows,
)

SCHEMA = "conv_id long, turn long, role string, text string, block string, tokens string"


def chats():
    draw = random.Random(4)
    bits = ["<|eot_id|>", "<\\|", "</s>", "<", "\\", "|", "[INST]", "[\\\\/INST]", " word", "é🎉", "\n"]
    rows = []
    for chat in range(12):
        if chat % 2:
            rows.append((chat, 0, "system", "Be kind. " * chat, "x", None))
        rows += [(chat, turn + 1, ("user", "assistant")[turn % 2],
                  "".join(draw.choices(bits, k=draw.randint(0, 60))), "x", None)
                 for turn in range(600 if chat == 3 else draw.randint(1, 30))]
    rows += [(20, None, None, None, None, None), (20, None, "assistant", "same", None, None),
             (20, None, "assistant", "same", None, None), (20, -7, "user", "first", None, None),
             (21, 5, "assistant", "long " * 5_000, None, None), (21, 6, "user", "", None, None)]
    return rows


@pytest.fixture(scope="module")
def windows(spark):
    table = spark.createDataFrame(chats(), SCHEMA).repartition(5)
    return read_windows(format_windows(table, max_tokens=400, history_tokens=80)).collect()


def test_every_turn_is_new_once_and_in_order(windows):
    want, got = defaultdict(list), defaultdict(list)
    for chat, turn, role, text, *_ in chats():
        want[chat].append((-1 if turn is None else turn, role or "", text or ""))
    for row in sorted(windows, key=lambda row: (row.conv_id, row.block, row.span)):
        got[row.conv_id] += [tuple(turn) for turn in row.turns]
    assert got == {chat: [turn[1:] for turn in sorted(turns)] for chat, turns in want.items()}


def test_only_new_assistant_texts_are_targets(windows):
    for row in windows:
        assert row.targets == [turn.text for turn in row.turns if turn.role == "assistant"]
        for start, length in row.loss:
            assert row.text[:start].endswith(TEXT_START)
            assert row.text[start + length:].startswith(TURN_END)


def test_windows_keep_the_system_turn_and_some_history(windows):
    repeated = 0
    for row in windows:
        shown = [turn.removeprefix(TURN_START).split(TEXT_START) for turn in row.text.split(TURN_END)[:-1]]
        assert len(shown) == row.n_turns == row.n_repeated + len(row.turns)
        if row.conv_id < 12 and row.conv_id % 2:
            assert shown[0] == ["system", "Be kind. " * row.conv_id]
            assert sum(role == "system" for role, _ in shown) == 1
        assert row.n_repeated <= 5
        repeated += row.n_repeated
        # 400 tokens of at most six letters each, unless one turn alone is longer.
        assert len(row.text) < 400 * 7 + 100 * row.n_turns or len(row.turns) == 1
    assert repeated > 50 and sum(row.conv_id == 3 for row in windows) > 10


def test_a_short_chat_is_one_window(spark):
    table = spark.createDataFrame([(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes.")],
                                  "conv_id long, turn int, role string, text string")
    row = format_windows(table).first()
    assert row.text == f"{TURN_START}user{TEXT_START}Hi{TURN_END}{TURN_START}assistant{TEXT_START}Yes.{TURN_END}"
    assert chat_digests(format_windows(table)).first()[1:4:2] == (2, 4)
    assert chat_digests(format_windows(table.limit(0))).count() == 0
