"""Corpus operators on small tables that the tests build; all texts are made up."""

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from scorekeep.llm import line_dedup, mixing, near_dedup, quality_classifier, quality_rules, sharding, toxicity, url_filter

DOCS = "doc_id long, text string, source string, lang string, size string, _row string"
WORDS = [f"w{i}" for i in range(400)]


def table(spark, texts, sources=None):
    """Documents with a null source now and then and extra columns whose names operators use too."""
    return spark.createDataFrame(
        [(i, t, (sources or ["a", "b", None])[i % len(sources or "abc")], "en", "extra", "extra") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    """Null, empty, blank, repeated, one-word and long texts, and near copies."""
    pick = random.Random(3)
    base = [" ".join(pick.choices(WORDS, k=pick.randint(5, 60))) for _ in range(40)]
    close = [b + f" tail{i}" for i, b in enumerate(base[:10])]
    return [None, "", " \n\t ", "one", "One", *base, *close, base[0].upper(), base[1], "ab " * 30_000, "x" * 50_000]


def test_shards_hold_equal_numbers_without_gaps(spark, odd_texts):
    docs = table(spark, [*odd_texts, *["same"] * 30])
    measured = sharding.measure_text(docs)
    rows = sharding.shard_rows(measured, 7, measured.columns).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    counts = [len(s) for s in slots.values()]
    assert len(rows) == docs.count() and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = sharding.shard_rows(measured.repartition(5), 7, measured.columns).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


@pytest.mark.parametrize("n", [1, 2, 3, 7, 40, 101])
def test_permutation_is_one_to_one(spark, n):
    places = [r[0] for r in spark.range(n).select(sharding.permute(F.col("id"), n, 5)).collect()]
    assert sorted(places) == list(range(n))


def test_mix_comes_near_its_targets(spark, odd_texts):
    rows = mixing.mix_sources(table(spark, odd_texts * 3), slice_docs=50).collect()
    taken, target, size = (collections.defaultdict(float) for _ in range(3))
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        size[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 16 and target[s] <= 3 * size[s] + 1e-6 for s in size)


def test_written_mix_comes_near_its_targets_in_many_shards(spark):
    docs = table(spark, [f"{i} " + "w " * (i % 50) for i in range(400)], list("abcdefghij"))
    mixed = mixing.mix_sources(docs, slice_docs=4)
    target = {r["source"]: r["target"] for r in mixed.select("source", "target").distinct().collect()}
    written = collections.Counter()
    for r in mixing.write_mix(mixed).collect():
        written[r["source"]] += len(r["text"].split())
    assert all(abs(written[s] - target[s]) <= 2 * 50 + 8 for s in target)


def test_documents_longer_than_their_quota_have_their_chance(spark):
    docs = table(spark, ["w " * 100] * 300, [f"{i:03}" for i in range(300)])
    written = collections.Counter(int(r["source"]) % 3 for r in mixing.write_mix(mixing.mix_sources(docs)).collect())
    assert 30 <= written[0] <= 70 and 90 <= written[1] <= 110 and 130 <= written[2] <= 170


def test_apportionment_gives_seats_to_the_highest_quotients(spark):
    votes = {"a": 53_000.0, "b": 24_000.0, "c": 23_000.0, "d": 0.0, "e": 9.0}
    held = dict.fromkeys(votes, 0)
    for _ in range(37):
        held[max(sorted(votes), key=lambda k: votes[k] / (2 * held[k] + 1))] += 1
    parties = spark.createDataFrame([(k, v, 37) for k, v in votes.items()], "party string, votes double, seats long")
    assert {r["party"]: r["won"] for r in mixing.apportion(parties, [], "party", "votes", "seats", "won").collect()} == held


def test_shards_get_the_blocks_of_a_plain_apportionment(spark):
    def seats(votes, n):
        held = dict.fromkeys(votes, 0)
        for _ in range(n if sum(votes.values()) else 0):
            held[max(sorted(votes), key=lambda k: votes[k] / (2 * held[k] + 1))] += 1
        return held

    pick = random.Random(2)
    words = {(s, k): pick.choice([0, 1, 7, 400, 5000]) for s in "abcde" for k in range(pick.randint(1, 9))}
    shards = spark.createDataFrame([((s,), k, n) for (s, k), n in words.items()], "_source struct<source: string>, _shard long, _words long")
    rows = mixing.block_quotas(shards, 8).collect()
    targets = {r["_source"]["source"]: r["target"] for r in rows}
    blocks = seats(targets, sum(words.values()) // 8)
    for s in targets:
        assert {r["_shard"]: r["_quota"] for r in rows if r["_source"]["source"] == s} == seats({k: n for (x, k), n in words.items() if x == s}, blocks[s])


def test_every_word_has_the_same_chance_whatever_its_document(spark):
    docs = table(spark, ["w " * (300 if i % 10 == 0 else 12) for i in range(200)], ["a", "b"])
    taken = collections.Counter()
    for seed in range(8):
        for r in mixing.mix_sources(docs, slice_docs=40, shard_words=900, seed=seed).where("source = 'a'").collect():
            taken[r["size"]] += r["taken"] / r["size"] / 8
    # Source a takes two thirds of its words; 20 of its 100 documents are long.
    assert taken[300] / 20 == pytest.approx(2 / 3, abs=0.03) and taken[12] / 80 == pytest.approx(2 / 3, abs=0.03)


def test_text_statistics_equal_plain_counting(spark, odd_texts):
    texts = [*odd_texts, "a b c d e f a b c d e f x\n\nq r\nq r\n#$ é", "k " * 12]
    rows = quality_rules.score_quality(table(spark, texts), quality_rules.ratio_table(spark, [0.0] * 16)).collect()
    for r in rows:
        text = r["text"] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
        count, covered = collections.Counter(windows), set()
        for i, w in enumerate(windows):
            covered |= set(range(i, i + 5)) if count[w] > 1 else set()
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"], r["n_symbols"]) == (
            len(found), sum(map(len, found)), len(covered), len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text)))


def test_spread_lines_stay_once(spark):
    texts = [f"own line number {i}\nread more on our site\nok" for i in range(12)] + [None, "", "read more on our site"]
    rows = line_dedup.drop_spread_lines(table(spark, texts, list("abcdef"))).orderBy("doc_id").collect()
    assert [("read more" in (r["text"] or "")) for r in rows] == [True] + [False] * 14
    assert rows[3]["text"] == "own line number 3\nok" and rows[12]["text"] is None and rows[13]["text"] == ""
    few = line_dedup.drop_spread_lines(table(spark, texts, list("abcd"))).collect()
    assert all(r["n_removed"] == 0 for r in few)


def test_short_lines_on_many_sites_stay_once(spark):
    texts = [f"own line number {i}\nShare\n\n{'Log in' if i < 9 else 'Sign up'}" for i in range(12)]
    rows = line_dedup.drop_spread_lines(table(spark, texts, list("abcdefghijkl"))).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == texts[:1] + [t.replace("\nShare", "") for t in texts[1:]]


def test_lines_are_alike_whatever_white_space_surrounds_them(spark):
    ends = ["", "\r", "\t", " \r", "\v", "\f"]
    rows = line_dedup.drop_spread_lines(table(spark, [f"\tread more on our site{end}\nown {end}" for end in ends], list("abcdef"))).collect()
    assert sorted(r["n_removed"] for r in rows) == [0, 1, 1, 1, 1, 1]


def test_near_duplicates_equal_brute_force(spark, odd_texts):
    texts = [t for t in odd_texts if t is None or len(t) < 10_000]
    sets = {}
    for i, t in enumerate(texts):
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 2]) for k in range(len(w) - 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_dedup.link_documents(table(spark, texts), width=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_many_short_texts_in_one_batch_keep_their_own_shingles(spark):
    texts = spark.range(0, 5000, 1, 1).selectExpr("id", "concat_ws(' ', 'a', id, transform(sequence(0, id % 3), i -> concat('b', i))) as text")
    rows = texts.select("id", near_dedup.sketch_documents(F.col("text"), 2).alias("s")).select("id", "s.n_shingles", "s.set_key").collect()
    assert [r["n_shingles"] for r in sorted(rows)] == [2 + i % 3 for i in range(5000)]
    assert len({bytes(r["set_key"]) for r in rows}) == 5000


def test_url_rules_and_classifier(spark):
    urls = [None, "nonsense", "http://A.Example.org/es/1?x", "https://example.org", "http://notorg/", "http://casino-bonus.example.net/en/5",
            "http://city-news.example.net/en/5", "http://x.com/de/1#a"]
    rules = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}
    rows = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert [(r["host"], r["path"], r["rule"]) for r in rows[:5]] == [
        ("", "", None), ("", "", None), ("a.example.org", "/es/1", "example.org/es/"), ("example.org", "", None), ("notorg", "/", None)]
    assert [r["verdict"] for r in rows[5:]] == ["block", "allow", "block"]


def test_toxicity_finds_unseen_texts(spark):
    pick = random.Random(1)
    # "grumbel" stands in for an insult; the texts are made up.
    texts = [" ".join([*pick.choices(WORDS, k=30), *(["grumbel" + pick.choice("abcdef")] if i % 4 == 0 else [])]) for i in range(400)]
    docs = table(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert sum(r["predicted"] == (r["doc_id"] % 4 == 0) for r in rows if 300 <= r["doc_id"] < 400) >= 97
    untaught = toxicity.learn_toxicity(docs, labels.where("toxic = 0"))
    assert {r["predicted"] for r in toxicity.score_toxicity(docs, untaught).collect()} == {0}


def test_quality_classifier_shrinks_small_sites(spark):
    good, bad = "Plain words in a row, as usual.", "BUY### NOW### $$$ 99 !!! BUY###"
    texts = [good if i % 3 else bad for i in range(150)] + [None, ""]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(90)], "doc_id long, quality int")
    rows = quality_classifier.classify_quality(docs, quality_classifier.fit_evidence(docs, labels)).collect()
    assert all(r["kept"] == (r["doc_id"] % 3 > 0) for r in rows if r["text"])
    assert {r["kept"] for r in quality_classifier.classify_quality(docs, None).collect()} == {True}


def test_prior_strength_follows_the_spread_between_groups(spark):
    def strength(spread):
        pick = random.Random(5)
        rows = []
        for _ in range(400):
            mean = pick.gauss(0.5, spread)
            found = [pick.gauss(mean, 0.2) for _ in range(20)]
            rows.append((20, sum(found), sum(x * x for x in found)))
        groups = spark.createDataFrame(rows, "n long, total double, squares double")
        return quality_classifier.prior_strength(groups, "n", "total", "squares", F.lit(8000), F.lit(sum(r[1] for r in rows) / 8000))

    assert strength(0.1) == pytest.approx(4, rel=0.25) and strength(0.02) > 50


def test_empty_tables_give_no_rows(spark):
    docs = table(spark, ["x"]).where("false")
    measured = sharding.measure_text(docs)
    for result in (sharding.shard_rows(measured, 4, measured.columns), mixing.mix_sources(docs), line_dedup.drop_spread_lines(docs),
                   quality_rules.score_quality(docs, quality_rules.ratio_table(spark, [0.0] * 4)), near_dedup.link_documents(docs), quality_classifier.classify_quality(docs, None)):
        assert result.count() == 0
