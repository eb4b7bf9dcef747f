"""Scans of single texts: small errors in notices, disguised personal data, symbols, and long repetitive texts.

All notices, names and addresses are made up for the tests.
"""

import random
import time

import pyarrow as pa
import pytest

from leakaudit.llm import decontamination, language, licenses, personal_data, syncmers


def test_notices_with_edits_are_found():
    draw = random.Random(1)
    for notice, label, edits in licenses.NOTICES * 20:
        text = list(notice)
        for _ in range(draw.randrange(edits + 1)):
            at = draw.randrange(1, len(text) - 1)
            text[at:at + draw.randrange(2)] = draw.choice(["", "x", "b"])
        n_words, _, fuzzy, score = licenses.scan(f"Some code. {''.join(text)}, see below".encode())
        assert (label, 2) in {(s["label"], s["first"]) for s in fuzzy} and 0.7 < score <= 1
        assert all(s["first"] + s["words"] <= n_words for s in fuzzy)


@pytest.mark.parametrize("text, labels", [
    ("Apache Licence, Version 2.0", {"apache"}), ("MIT Licence", {"mit"}), ("licensed under the MIT Licence", {"mit"}),
    ("omit license headers", set()), ("give it license", set()), ("a licence", set()),
])
def test_short_phrases_allow_one_edit(text, labels):
    assert {s["label"] for s in licenses.scan(text.encode())[2]} == labels


@pytest.mark.parametrize("text, found", [
    ("write to jo (at) example (dot) org now", ["jo (at) example (dot) org"]),
    ("jo dot smith at mail dot example dot org", ["jo dot smith at mail dot example dot org"]),
    ("a.b [at] example.org, c @ example.org", ["a.b [at] example.org", "c @ example.org"]),
    ("ivаn@example.com", ["ivаn@example.com"]), ("jo dot smith@example.com", ["jo dot smith@example.com"]),
    ("ann@example.com and b (at) example.org", ["b (at) example.org"]),
    ("look at the dot", []), ("(at) example (dot) org", []),
])
def test_disguised_addresses(text, found):
    assert [text[s["start"]:s["end"]] for s in personal_data.scan(text.encode())[1]] == found


@pytest.mark.parametrize("kind, find", [
    ("email", "jo [at] mail [dot] example.org"), ("email", "ｊｏ@example.org"),
    ("ip", "192[.]168[.]0[.]1"), ("ip", "192 dot 168 dot 0 dot 1"), ("ip", "192.168.0(dot)1"), ("ip", "10 dot zero dot zero dot one"),
    ("ip", "one nine two dot one six eight dot zero dot one"), ("ip", "one nine two.one six eight.zero.one"),
    ("card", "four one one one, " + "one one one one, " * 2 + "one one one one"), ("card", "４１１１ 1111 1111 1111"),
    ("phone", "plus one five five five zero one zero zero one nine nine"), ("phone", "+1[.]555[.]010[.]0199"),
    ("phone", "plus one dot five five five dot zero one zero dot zero one nine nine"),
])
def test_every_kind_is_found_in_disguise(kind, find):
    plain, disguised = personal_data.scan(f"see: {find}; thanks".encode())
    assert (plain, disguised) == ([], [{"kind": kind, "start": 5, "end": 5 + len(find)}])


@pytest.mark.parametrize("scan, unit", [
    (personal_data.scan, "a dot "), (personal_data.scan, "1.2."), (personal_data.scan, "one dot 2."), (personal_data.scan, "jo at ex dot org "),
    (licenses.scan, "mit license, relesed under the mit licence. "),
])
def test_time_is_linear_in_the_text(scan, unit):
    start = time.process_time()
    scan((unit * 20_000 + " @ b").encode())
    assert time.process_time() - start < 30


def test_matches_are_verbatim_and_placed_in_both_texts():
    words = [f"w{i}" for i in range(15)]
    queries = decontamination.QuerySuffixes([("a", [w.encode() for w in words])], 10)
    text = ["x", *words, *words, "y", *words[3:], *words[:12]]
    [got] = decontamination.match_shard(pa.array([" ".join(text)]), queries)
    assert [(s["start"], s["words"], s["item_start"]) for s in got["longest"]] == [(1, 15, 0), (16, 15, 0), (32, 12, 3), (44, 12, 0)]
    assert (got["n_words"], got["n_hit"], got["items"]) == (56, 54, ["a"])


def test_languages_that_cannot_be_learned_are_not_accepted():
    draw = random.Random(2)
    texts = [" ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(8)) for _ in range(400)]
    model = language.train([(text, draw.choice(["en", "fr"])) for text in texts[:200]] * 3)
    assert sum(model.predict(text)["accepted"] for text in texts[200:]) < 20


def test_only_letters_count_as_text():
    assert len(language.subwords("12 😀 — 🎉!")) == 0
    assert all(len(language.subwords(text)) for text in ("a", "é", "字", "𠀀"))
    assert language.train([("hello there", "en")] * 10).predict("😀 🎉")["language"] == language.UNKNOWN


def test_numbers_of_any_length():
    digits = "0" * 5000
    plain = personal_data.scan(f"{digits}.1.1.1 {digits} +{digits} {digits}@example.com".encode())[0]
    assert [(s["kind"], s["start"], s["end"]) for s in plain if s["kind"] == "ip"] == [("ip", 0, 5006)]
    plain, disguised = personal_data.scan(f"{digits} dot 1 dot 1 dot 1, {'9' * 5000} dot 1 dot 1 dot 1, one {digits} two three four five".encode())
    assert not plain and [s["kind"] for s in disguised if s["kind"] == "ip"] == ["ip"]


def test_copies_of_a_text_are_sampled_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(language, "train", seen.extend)
    rows = spark.range(20_000).selectExpr("'same text' text", "'en' lang").unionByName(
        spark.range(3000).selectExpr("concat('text ', id, repeat('x', 500)) text", "'en' lang"))
    language.fit(rows, per_language=300, most_chars=100)
    assert 200 < len(seen) < 400 and max(len(text) for text, _ in seen) == 100


def test_every_text_meets_the_next_one(spark):
    ids = [None, None, *range(-5, 900, 3), 7, 7, 10**12]
    rows = [(i, f"{n}") for n, i in enumerate(ids)]
    got = syncmers.with_next(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(7)).collect()
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert sorted((r.text, r.following) for r in got) == sorted(
        (a[1], b[1]) for a, b in zip(order, order[1:] + order[:1], strict=True))
    assert syncmers.with_next(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
