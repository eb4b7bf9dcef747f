"""Conversation operators against plain single-process readings. All turns are made up for the tests."""

import random

import pytest

from leakaudit.llm import conversation_repair, prefix_trie, repeats, suffix_sort
from tests.llm import brute

SCHEMA = "conv_id long, turn long, role string, text string, place int, node string, key int, part int"


def made_up_rows():
    draw, rows = random.Random(7), [(None, 0, "user", "No conversation."), (900, None, None, None)]
    for i in range(60):
        for turn in range(draw.randrange(12)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", None, "tool"]) if draw.random() < 0.4 else ("user", "assistant")[turn % 2]
            text = draw.choice(["Yes.", "No!", "Why?", "cut off", "", " \n", None, "é😀 fine."])
            rows += [(i, draw.choice([turn, turn, turn, None, 3]), role, text)] * draw.choice([1, 1, 1, 2])
    rows += [(i, turn, ("user", "assistant")[turn % 2], "Same start.") for i in range(100, 140) for turn in range(i % 9)]
    rows += [(200, turn, ("user", "assistant", "tool")[turn % 3], f"Turn {turn // 2}.") for turn in range(300)]
    return rows


ROWS = made_up_rows()


@pytest.fixture(scope="module")
def conversations(spark):
    return spark.createDataFrame([(*r, 1, "x", 2, 3) for r in ROWS], SCHEMA).repartition(5)


@pytest.mark.parametrize(("height", "block"), [(32, 4096), (3, 7)])
def test_trie(conversations, monkeypatch, height, block):
    monkeypatch.setattr(prefix_trie, "HEIGHT", height)
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    got = sorted((tuple(r) for r in prefix_trie.prefix_trie(conversations).collect()), key=str)
    assert got == brute.trie({i: [row[1:] for row in turns] for i, turns in brute.in_order(ROWS).items()})


@pytest.mark.parametrize("chunk", [1 << 15, 4])
def test_repair(conversations, monkeypatch, chunk):
    monkeypatch.setattr(conversation_repair, "CHUNK", chunk)
    repairs = conversation_repair.find_repairs(conversations)
    digest = conversation_repair.digest_repaired(conversation_repair.apply_repairs(conversations, repairs))
    sums = repairs.groupBy("conv_id").sum("blank", "duplicate", "truncated", "illegal", "cost")
    got = {r[0]: tuple(r)[1:] for r in sums.join(digest, "conv_id").collect()}
    assert got == {i: brute.repair(turns) for i, turns in brute.in_order(ROWS).items()}


def test_empty_tables(conversations):
    none = conversations.limit(0)
    assert prefix_trie.prefix_trie(none).count() == 0
    repairs = conversation_repair.find_repairs(none)
    assert repairs.count() == conversation_repair.apply_repairs(none, repairs).count() == 0


def test_suffixes_come_in_order(monkeypatch):
    import numpy as np

    draw, width = random.Random(2), 136
    for _ in range(40):
        monkeypatch.setattr(suffix_sort, "BLOCK", draw.choice([3, 17, 1 << 16]))
        monkeypatch.setattr(suffix_sort, "MEMORY", draw.choice([200, 1 << 26]))  # with and without scratch files
        letters = draw.choice([b"ab", b"abcdefgh", b"a", bytes(range(1, 250))])
        base = bytes(draw.choices(letters, k=300))
        texts = [base[(at := draw.randrange(220)):at + draw.randrange(50, 77)] if draw.random() < 0.6 else bytes(draw.choices(letters, k=60))
                 for _ in range(draw.randrange(1, 40))]
        raw = b"".join(t.ljust(width, b"\xff") for t in texts)
        needed = np.array([len(t) - 49 for t in texts])
        found, before = [], None
        for _, items in suffix_sort.Sorter(np.frombuffer(raw, np.uint8), width, needed).descending():
            for at, shared in items.tolist():
                here = raw[at:at + 50].ljust(50, b"\xff")
                if before and before[0] == here[0]:
                    assert before >= here and shared == next((i for i in range(50) if before[i] != here[i]), 50)
                found, before = [*found, at], here
        assert len(found) == len(set(found)) and {i * width + j for i, n in enumerate(needed) for j in range(n)} <= set(found)


def test_filter_places_survive_as_gaps():
    import numpy as np

    for places in ([], [0], [65535], [0, 255, 510, 511, 5000], range(0, 65536, 7)):
        places = np.array(places, np.int64)
        assert repeats.from_gaps(repeats.as_gaps(places)).tolist() == places.tolist()
