"""License phrases and notices against a plain search; all texts are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from scorekeep.llm.license_scan import PHRASES, scan_licenses

NOTICE = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"


def scanned(spark, texts):
    docs = spark.createDataFrame([(i, t, "extra", "extra") for i, t in enumerate(texts)], "doc_id long, text string, labels string, _row string")
    return {r["doc_id"]: r for r in scan_licenses(docs).collect()}


def test_phrases_equal_a_plain_search(spark):
    pick = random.Random(4)
    parts = ["cc", "by", "CC-BY", "general", "public", "license", "all rights", "Rights reserved", "é", "K", "x", "All Rights, Reserved."]
    texts = [None, "", "!?", "cc", "all rights all rights reserved", "general public general public license", *[
        pick.choice([" ", ", ", "\n"]).join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(300)]]
    rows = scanned(spark, texts)
    for i, text in enumerate(texts):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words))
                  if words[k : k + len(phrase.split())] == phrase.split()]
        r = rows[i]
        assert (r["n_words"], r["n_base"]) == (len(words), len(places)), text
        assert (r["first_word"], r["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))


@pytest.mark.parametrize(("text", "labels"), [
    (NOTICE, "bsd"), (NOTICE.replace("source and", "source code and").upper(), "bsd"), (NOTICE.replace(" are permitted", ""), "bsd"),
    (" ".join(NOTICE.split()[:7]), ""), (" ".join(sorted(NOTICE.split())), ""), ("Released under the MIT License.", "mit"),
    ("CC BY-SA 4.0", "cc-by,cc-by-sa")])
def test_notices_are_found_though_words_differ(spark, text, labels):
    rows = scanned(spark, ["some words before " * 40 + text + " and after"])
    assert rows[0]["labels"] == labels and (rows[0]["score"] >= 0.8) == bool(labels)


def test_repeated_rows_long_texts_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "cc by x"), (1, "cc by x"), (1, "cc by cc by"), (None, "cc by"), (2, "all rights reserved " * 30_000)],
                                 "doc_id long, text string")
    counts = sorted(r["n_base"] for r in scan_licenses(docs).collect())
    assert counts == [1, 1, 1, 2, 30_000]
    assert scan_licenses(docs.where(F.lit(False))).count() == 0
