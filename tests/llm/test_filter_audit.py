"""The filter audit against trying every order; all rows are made up."""

import random
from collections import defaultdict
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from scorekeep.llm import filter_audit


def test_flags_follow_the_rules(spark):
    filler = " ".join(f"w{i}" for i in range(200))
    rows = [(1, filler, "en"), (2, filler, "de"), (None, filler, "en"), (None, filler, "en"), (1, filler, None), (3, filler + " $", "en"), (4, None, ""),
            (5, "", "en"), (6, "a " * 200, None), (7, filler + " A" * 30, "en"), (9, filler + " |", "en"), (8, filler + " |", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    flagged = filter_audit.flag_documents(docs).collect()
    fails = sorted((r["id"] or 0, r["part"], "".join(f for f in "ABCDE" if r[f])) for r in flagged)
    assert fails == sorted([(1, "en", ""), (2, "de", "E"), (0, "en", ""), (0, "en", ""), (1, "", ""), (3, "en", "D"), (4, "", "A"), (5, "en", "AE"),
                            (6, "", "B"), (7, "en", "C"), (9, "en", "DE"), (8, "en", "D")])
    assert len({r["number"] for r in flagged}) == len(rows)


def test_sorted_lists_merge_like_sets():
    pick = random.Random(2)
    for _ in range(200):
        a, b = (sorted(pick.sample(range(60), pick.randint(0, 40))) for _ in range(2))
        one, other = np.array(a, np.int64), np.array(b, np.int64)
        assert filter_audit.merge(one, other).tolist() == sorted({*a, *b})
        assert one[filter_audit.found_in(one, other)].tolist() == sorted({*a} & {*b})


def test_every_order_equals_applying_the_filters(spark):
    pick = random.Random(6)
    rows = [(n * 7919, pick.choice(["en", "de", ""]), *[pick.random() < share for share in (0.5, 0.2, 0.05, 0.3)], pick.random() < 0.4)
            for n in range(700)] + [(10**7 + n, "none fail", *[False] * 4, n == 0) for n in range(3)]
    flagged = spark.createDataFrame(rows, "number long, part string, A boolean, B boolean, C boolean, D boolean, good boolean")
    want, totals = {}, defaultdict(int)
    for part in {r[1] for r in rows}:
        for order in permutations(range(4)):
            left = [r for r in rows if r[1] == part]
            for step, f in enumerate(order, 1):
                fail = [r for r in rows if r[1] == part and r[2 + f]]
                removed = [r for r in left if r[2 + f]]
                left = [r for r in left if not r[2 + f]]
                totals[part, f] += len(removed)
                want[part, "".join("ABCD"[i] for i in order), step] = (
                    len(left), len(removed), len(fail) - len(removed), sum(sum(r[2:6]) == 1 for r in fail), sum(r[6] for r in removed))
    found = filter_audit.audit_orders(flagged, list("ABCD"), ["good"]).collect()
    assert {tuple(r[:3]): tuple(r[3:8]) for r in found} == want and len(found) == len(want)
    assert all(r["shapley"] == totals[r["part"], "ABCD".index(r["filter_order"][r["step"] - 1])] for r in found)


def test_marks_come_from_any_label_row(spark):
    flagged = spark.createDataFrame([(1,), (2,), (3,), (None,)], "id long")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, None), (None, 1)], "doc_id long, quality int")
    rows = filter_audit.mark_documents(flagged, labels, {"good": F.col("quality") == 1}).collect()
    assert {r["id"]: r["good"] for r in rows} == {1: True, 2: False, 3: None, None: None}


def test_no_rows_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.audit_orders(filter_audit.flag_documents(docs), list("ABCDE"), []).count() == 0
