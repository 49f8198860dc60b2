"""Periodic runs against a search of every period; all texts are made up."""

import random

from scorekeep.llm.runs import collapse_runs


def plain_runs(words, least=12):
    """All runs as (start, length, period), by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start + period >= max(least, 2 * period):
                found.setdefault((start, i + period), period)
            i += i == start
    return sorted((start, end - start, period) for (start, end), period in found.items())


def made_up_text(pick):
    words = [pick.choice("abcdefgh"[: pick.choice([1, 2, 3, 8])]) for _ in range(pick.randint(0, 70))]
    at, period = pick.randint(0, len(words)), pick.randint(1, 8)
    return " ".join(words[:at] + (words[at : at + period] * 20)[: pick.randint(0, 60)] + words[at:])


def test_runs_equal_a_search_of_every_period(spark):
    pick = random.Random(7)
    texts = [None, "", " \n", "word", "a b " * 6, "A a " * 6, "a b " * 12, *[made_up_text(pick) for _ in range(400)]]
    docs = spark.createDataFrame([(t, "extra", "extra") for t in texts], "text string, runs string, _row string")
    rows = collapse_runs(docs).collect()
    assert len(rows) == len(texts) and rows[0]["_row"] == "extra"
    for r in rows:
        words = (r["text"] or "").replace("\n", " ").replace(" ", "~").split()
        runs = plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(x) for x in r["runs"]] == runs
        assert r["collapsed"].replace(" ", "~") == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_long_texts_and_equal_rows(spark):
    texts = ["k " * 100_000, " ".join(f"x{i % 977}" for i in range(50_000)), "one two " * 9, "one two " * 9]
    rows = collapse_runs(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)).collect()
    assert [[tuple(x) for x in r["runs"]] for r in rows] == [[(0, 100_000, 1)], [(0, 50_000, 977)], [(0, 18, 2)], [(0, 18, 2)]]
    assert rows[0]["collapsed"] == "k" and rows[2]["collapsed"] == "one two"


def test_no_rows_give_no_rows(spark):
    assert collapse_runs(spark.createDataFrame([], "text string")).count() == 0
