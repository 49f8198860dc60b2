"""URL filters: allow and block lists, and a classifier on URL text for what they leave open."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekeep.llm.common import stored_model, with_results

ALLOW, BLOCK = "allow", "block"

# A small hand-labelled table to train on: sites of each kind as they are usually named, invented for this purpose.
UNWANTED = """royalroulette.example.com/slots/no-deposit spin-and-win.example.net/jackpot livebets24.example.org/odds/today
onlinepokerroom.example.com/signup-bonus lottery-results-winner.example.net/claim 1stcasino.example.com/promo sportwetten-tipps.example.org/bonus-code
apuestas-gratis.example.net/registro generic-pills-shop.example.com/order/no-prescription cheapmeds4u.example.net/buy rxdiscountpharmacy.example.com/tablets
slimfast-miracle.example.org/lose-weight-now keto-gummies-deal.example.com/buy-now replicawatchstore.example.net/luxury handbags-outlet-sale.example.com/80-off
sneaker-factory-outlet.example.net/discount hotgirlsnearyou.example.com/chat-now freeadultcams.example.net/live xxxtube.example.org/videos/hd
singles-dating-tonight.example.com/join sexkontakte.example.net/anmelden escortdirectory.example.org/city quick-payday-loan.example.com/apply-now
badcreditcash.example.net/instant-approval bitcoin-doubler.example.org/invest forex-signals-profit.example.com/earn-money passive-income-secret.example.net/join
cryptogiveaway.example.com/airdrop get-rich-fast.example.org/method serialkeys-download.example.net/crack/full-version warezworld.example.org/keygen
free-movies-stream.example.com/watch/full-hd torrent-mirror.example.net/download-free modapk-hack.example.org/unlimited-coins
adserver.example.com/click?banner trackingpixel.example.net/redirect/offer popunder-traffic.example.org/go/campaign affiliate-offers.example.com/landing/clickid
buy-backlinks-cheap.example.net/seo-service article-spinner.example.org/generated/keyword expired-domains-park.example.com/related-searches
free-iphone-survey.example.net/claim-prize you-are-a-winner.example.com/gift-card verify-account-login.example.org/secure/update
essay-writers-cheap.example.com/order-now instagram-followers-buy.example.net/cheap""".split()
ORDINARY = """springfieldcouncil.example.org/planning/minutes statelibrary.example.org/catalogue/manuscripts universityofnorthport.example.org/physics/lectures
history-of-bridges.example.net/articles/suspension kitchengardennotes.example.com/2021/05/tomatoes thevalleygazette.example.com/news/schools
birdwatching-diary.example.net/spring/warblers open-source-geometry.example.org/docs/install museumofglass.example.org/exhibitions/roman
st-marys-primary.example.org/parents/newsletter cyclingroutes.example.net/coast/day-3 chess-openings-explained.example.com/sicilian
woodlandtrust.example.org/trees/oak pediatricadvice.example.org/fever/when-to-call railwaytimetables.example.net/stations/junction
journal-of-soil-science.example.org/volume-12/abstract breadbakers-forum.example.com/thread/sourdough-starter astronomyclub.example.org/meetings
grammar-reference.example.net/verbs/past-tense knittingpatterns.example.com/scarves/beginner districtcourt.example.org/judgments/2019
rechtschreibung-lernen.example.net/uebungen/kommas stadtarchiv.example.org/bestand/urkunden wanderwege-harz.example.com/touren kochrezepte-oma.example.net/suppen
bibliotheque-municipale.example.org/horaires histoire-des-sciences.example.net/articles/pasteur recettes-de-famille.example.com/tartes
ayuntamiento-villaverde.example.org/servicios/agua cuentos-para-leer.example.net/infantil observatorio-astronomico.example.org/noticias
small-engine-repair.example.com/guides/carburetor localweather.example.net/forecast/week volunteer-fire-brigade.example.org/training
lindas-travel-journal.example.com/portugal/lisbon guitar-lessons.example.net/chords/minor parliament-records.example.org/debates/1998
databasedesign.example.com/tutorial/indexes film-society.example.org/reviews/documentary watercolour-painting.example.net/brushes
beekeepers-association.example.org/hives/winter philosophy-reading-group.example.com/notes/kant localfootballclub.example.net/fixtures
marine-biology-lab.example.org/publications/corals antique-clocks.example.com/repair/pendulum townchoir.example.org/concerts""".split()


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def match_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits: ``name/path`` covers that host, its subdomains and paths that start so."""
    chain = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        chain = F.when(fits, F.lit(rule)).otherwise(chain)
    return chain


def grams(host: Column, path: Column, sizes: tuple[int, ...] = (3, 4)) -> Column:
    """Character n-grams of host and path, each marked by the part it comes from."""
    def of(part: Column, mark: str, n: int) -> Column:
        framed = F.concat(F.lit("^"), part, F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(framed) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(framed, i, F.lit(n))))

    return F.concat(*[of(part, mark, n) for n in sizes for part, mark in ((host, "h"), (path, "p"))])


def small_labelled_table(spark: SparkSession) -> DataFrame:
    """The hand-labelled sites as (host, path, label), each with its page and with the site alone."""
    pages = [(f"https://{url}", label) for urls, label in ((UNWANTED, 0), (ORDINARY, 1)) for page in urls for url in (page, page.partition("/")[0] + "/")]
    host, path = split_url(F.col("url"))
    return spark.createDataFrame(pages, "url string, label int").select(host.alias("host"), path.alias("path"), "label")


def fit_url_model(labelled: DataFrame, buckets: int = 1 << 14, max_rows: int = 20_000):
    """Logistic regression on hashed n-grams of a small table (host, path, label), where label 1 is good.

    At most ``max_rows`` distinct URLs are used, picked by hash. Returns None
    when the table doesn't hold both labels.
    """
    rows = labelled.select("host", "path", F.col("label").cast("double").alias("label")).dropna().distinct() \
        .orderBy(F.xxhash64("host", "path"), "host", "path", "label").limit(max_rows) \
        .select("label", grams(F.col("host"), F.col("path")).alias("_grams")).cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        return stored_model(Pipeline(stages=[
            HashingTF(inputCol="_grams", outputCol="_features", numFeatures=buckets, binary=True),
            LogisticRegression(featuresCol="_features", probabilityCol="_probability", rawPredictionCol="_raw",
                               predictionCol="_prediction", regParam=0.01, maxIter=30)]).fit(rows))
    finally:
        rows.unpersist()


def judge_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None, url_col: str = "url",
               threshold: float = 0.3) -> DataFrame:
    """Allow or block every URL.

    ``rules`` maps rules such as ``example.org/es/`` to allow or block; the
    longest that fits decides. Where none fits, a classifier does, trained on
    ``labelled`` (host, path, label; 1 is good), by default the small table of
    this module; it blocks below ``threshold``. With fewer than two classes to
    learn from, such URLs are allowed.

    Adds host, path, rule (null where the classifier decided), score (null
    where it can't) and verdict to the input's columns and replaces columns of these names. Null and
    malformed URLs have an empty host and path and are judged as such.
    """
    host, path = split_url(F.col(url_col))
    rows = (pages.select(F.struct("*").alias("_row"), host.alias("host"), path.alias("path"))
            .withColumn("_rule", match_rule(F.col("host"), F.col("path"), rules)))
    verdict = F.create_map(*[F.lit(x) for item in rules.items() for x in item])[F.col("_rule")] if rules else F.lit(None).cast("string")
    model = fit_url_model(small_labelled_table(pages.sparkSession) if labelled is None else labelled)
    if model is None:
        scored = rows.withColumn("_score", F.lit(None).cast("double"))
    else:
        scored = model.transform(rows.withColumn("_grams", grams(F.col("host"), F.col("path")))) \
            .withColumn("_score", vector_to_array("_probability")[1])
    guess = F.when(F.col("_score") < threshold, BLOCK).otherwise(ALLOW)
    return with_results("_row", scored, {"host": F.col("host"), "path": F.col("path"), "rule": F.col("_rule"),
                                         "score": F.col("_score"), "verdict": F.coalesce(verdict, guess)})
