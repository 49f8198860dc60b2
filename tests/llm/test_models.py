"""What the models learn, against hand-computed values and held-out rows; all texts and sites are made up."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from scorekeep.llm import quality_classifier, quality_rules, toxicity, url_filter


@pytest.fixture
def observed(spark):
    """A session that has observed a query, as any user's may have."""
    spark.range(5).observe(Observation("rows"), F.count("*")).write.format("noop").mode("overwrite").save()


def test_ratios_equal_plain_counting(spark):
    pick = random.Random(5)
    texts = {i: " ".join(pick.choices("abcdefgh"[: 3 + i % 6], k=pick.randint(0, 40))) for i in range(60)} | {60: None, 61: ""}
    trusted, buckets, prior = {i for i in texts if i % 4 == 0}, 64, 2.0
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    ids = spark.createDataFrame([(i,) for i in [*trusted, None, 0]], "doc_id long")
    grams = spark.createDataFrame([(a, b) for a, b in itertools.product("abcdefgh", [None, *"abcdefgh"])], "a string, b string")
    h = grams.select("a", "b", F.pmod(F.xxhash64("a"), F.lit(buckets)).alias("one"), F.pmod(F.xxhash64(F.xxhash64("a"), F.xxhash64("b")), F.lit(buckets)).alias("two"),
                     F.pmod(F.xxhash64(F.xxhash64("a"), F.lit(None).cast("long")), F.lit(buckets)).alias("last")).collect()
    bucket = {(r.a, r.b): r.last if r.b is None else r.two for r in h} | {r.a: r.one for r in h}
    counts = {kind: Counter() for kind in ("raw", "trusted")}
    for i, text in texts.items():
        words = (text or "").split()
        found = [bucket[w] for w in words] + [bucket[pair] for pair in itertools.zip_longest(words, words[1:])]
        counts["raw"].update(found)
        counts["trusted"].update(found if i in trusted else [])
    share = counts["trusted"].total() / counts["raw"].total()
    expected = [math.log((counts["trusted"][b] + prior) / (counts["raw"][b] * share + prior)) for b in range(buckets)]
    fitted = quality_rules.fit_ratio(docs, ids, buckets=buckets, prior=prior)
    assert fitted.first()[0] == pytest.approx(expected, abs=1e-6)

    rows = {r.doc_id: r for r in quality_rules.score_quality(docs, fitted, threshold=0.0).collect()}
    for i, text in texts.items():
        words = (text or "").split()
        total = sum(expected[bucket[w]] for w in words) + sum(expected[bucket[pair]] for pair in itertools.zip_longest(words, words[1:]))
        assert rows[i].ratio == pytest.approx(total / (2 * len(words)) if words else 0, abs=1e-5)
        assert rows[i].kept == (not rows[i].base_failed and rows[i].ratio >= 0)


def test_toxicity_learns_pairs_of_terms(spark):
    """Neither "grumbel" nor "neighbours" says anything alone: only both together are labelled."""
    pick = random.Random(3)
    kinds = [(), ("grumbel",), ("neighbours",), ("grumbel", "neighbours")]
    rows = []
    for i in range(1600):
        words = [*pick.choices([f"w{k}" for k in range(60)], k=12), *kinds[i % 4]]
        pick.shuffle(words)
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 3)) for i in range(1200)], "doc_id long, toxic int")
    found = [r for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect() if r.doc_id >= 1200]
    right = sum(r.predicted == int(r.doc_id % 4 == 3) for r in found)
    mean = [sum(r.score for r in found if r.doc_id % 4 == kind) / 100 for kind in range(4)]
    assert right >= 360 and mean[3] > 0.5 > 0.3 > max(mean[:3])


def test_posteriors_equal_hand_computed_ones(spark, observed):
    good, bad = "Plain words in a row, as usual.", "BUY### NOW### $$$ 99 !!! BUY###"
    rows = [(i, good if (i * 7) % 10 < share else bad, site, section) for i, (site, section, share) in enumerate(
        [("a", "x", 9)] * 60 + [("a", "y", 6)] * 40 + [("b", "x", 2)] * 50 + [("c", None, 5)] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    model = quality_classifier.fit_evidence(docs, docs.select("doc_id", (F.col("text") == good).cast("int").alias("quality")))
    found = quality_classifier.classify_quality(docs, model).collect()

    def spread(groups, parent):
        """Prior strength by the textbook: the variance within groups over the one between them."""
        docs_n, groups_n = sum(map(len, groups.values())), len(groups)
        within = sum(sum((p - sum(g) / len(g)) ** 2 for p in g) for g in groups.values()) / (docs_n - groups_n)
        parents = {k: parent(k) for k in groups}
        between = sum(len(g) * (sum(g) / len(g) - sum(parents[k]) / len(parents[k])) ** 2 for k, g in groups.items())
        lost = sum(len(g) / len(parents[k]) for k, g in groups.items())
        uneven = sum(len(g) ** 2 / len(parents[k]) for k, g in groups.items())
        return within / ((between - (groups_n - lost) * within) / (docs_n - uneven))

    sites, sections = {}, {}
    for r in found:
        sites.setdefault(r.source, []).append(r.evidence)
        sections.setdefault((r.source, r.lang), []).append(r.evidence)
    everything = [r.evidence for r in found]
    overall = sum(everything) / len(everything)
    of_site, of_section = spread(sites, lambda _: everything), spread(sections, lambda k: sites[k[0]])
    odds = lambda p: math.log(p / (1 - p))
    for r in found:
        site = (sum(sites[r.source]) + of_site * overall) / (len(sites[r.source]) + of_site)
        section = (sum(sections[r.source, r.lang]) + of_section * site) / (len(sections[r.source, r.lang]) + of_section)
        assert (r.site_share, r.section_share) == pytest.approx((site, section), rel=1e-6)
        assert odds(r.score) == pytest.approx(odds(r.evidence) + odds(section) - odds(overall), rel=1e-5)


HELD_OUT = """casinobonusclub.example.com/free-spins betting-tips-now.example.net/odds discount-tablets-online.example.org/buy watch-free-hd.example.com/stream
cheap-followers.example.net/order adult-livechat.example.com/join instantloans.example.org/apply winner-claims.example.net/prize click-redirect.example.com/offer
keygen-full.example.org/download""".split(), """villagelibrary.example.org/reading-group school-history.example.net/articles forest-birds.example.com/notes regionalarchive.example.org/minutes
physics-tutorial.example.net/lectures garden-society.example.org/meetings painting-lessons.example.com/guides stadtbibliothek.example.org/bestand
recettes-de-printemps.example.net/soupes repair-manuals.example.com/engine""".split()


def test_new_sites_are_mostly_told_apart(spark, observed):
    pages = spark.createDataFrame([(f"http://{u}", label) for label, urls in enumerate(HELD_OUT) for u in urls], "url string, label int")
    rows = url_filter.judge_urls(pages, {}).collect()
    assert sum((r.verdict == "allow") == bool(r.label) for r in rows) >= 16


def test_rules_equal_a_plain_search(spark):
    pick = random.Random(9)
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    urls = ["://" .join([pick.choice(["http", "", "a://b"]), pick.choice(["", "A.", "x.y."]) + pick.choice(["example.org", "EXAMPLE.com", "org", "notorg", "com", "é.com"])
                         + pick.choice(["", "/", "/es/2", "/en/1", "/en/12", "/en/2", "/fr/", "/de", "/de/?x", "?/de/", "#/fr/"])]) for _ in range(400)]
    for r in url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect():
        rest = r.url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end], rest[end:].split("?")[0].split("#")[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fit = [rule for rule in rules if ("." + host).endswith("." + rule.split("/", 1)[0]) and path.startswith("/" + rule.split("/", 1)[1])]
        assert (r.host, r.path, r.rule) == (host, path, max(fit, key=len, default=None))
        assert r.rule is None or r.verdict == rules[r.rule]
