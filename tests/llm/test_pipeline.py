"""The stages of the corpus pipeline on odd rows; all texts are made up."""

import random

import pytest

import corpus_pipeline

# Extra columns bear names that the stages use for results of their own.
DOCS = "doc_id long, text string, source string, size string, kept string, n_lines string, taken string, `a.b` string, _row string"
PICK = random.Random(4)
TEXTS = [" ".join(PICK.choices([f"w{k}" for k in range(500)], k=60)) + f"\nread more on our site\nown line {i}" for i in range(30)]
ODD = [None, "", " \n", "read more on our site", "one"]


def documents(spark, texts, ids=None):
    extra = ("size", "kept", "lines", "taken", "dotted", "row")
    return spark.createDataFrame([(i if ids is None else ids[i], t, [*"abcdef", None][i % 7], *extra) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(0, 1)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1], ids=[name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_the_columns_of_documents(spark, folder, name, stage):
    docs = documents(spark, TEXTS + ODD)
    docs = docs.union(docs)
    left = stage(spark, docs, folder)
    assert left.dtypes == docs.dtypes
    rows = left.collect()
    assert {tuple(r)[3:] for r in rows} == {("size", "kept", "lines", "taken", "dotted", "row")}
    texts = [r.text for r in rows]
    if name == "quality rules":
        assert sorted(texts) == sorted(TEXTS * 2)
    elif name == "line dedup":
        assert len(texts) == len(docs.collect()) - 2 and texts.count(None) == 2 and sum("read more" in (t or "") for t in texts) == 2
    elif name == "near-duplicates":
        assert sorted(filter(str.strip, filter(None, texts))) == sorted([*TEXTS, "read more on our site", "one"]) and texts.count(None) == 2
    else:
        assert set(texts) <= set(TEXTS + ODD) - {None, "", " \n"} and texts
    assert stage(spark, docs.where("false"), folder).count() == 0


def test_tokens_of_odd_rows(spark, folder):
    rows = corpus_pipeline.tokenise(spark, documents(spark, [*ODD, "one"]), folder).collect()
    assert len(rows) == 6 and all(r.n_tokens >= 2 for r in rows)


def test_one_document_of_each_group_stays_though_ids_repeat_or_are_missing(spark):
    text = " ".join(f"w{i}" for i in range(40))
    other = " ".join(f"v{i}" for i in range(40))
    docs = documents(spark, [text, text, text + " x", other, other, None, "alone"], [7, 7, 9, None, None, None, 7])
    left = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in left) == sorted([(7, text), (0, other), (0, ""), (7, "alone")])

def test_one_of_each_group_is_left_whatever_its_ids(spark):
    one, two, three = (" ".join(f"{kind}{i}" for i in range(40)) for kind in "abc")
    rows = [(7, one), (3, one), (3, one), (None, one + " more"), (None, two), (None, two), (5, three), (5, "another text"), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert {tuple(r) for r in left} == {(3, one), (None, two), (5, three), (5, "another text"), (8, None)} and len(left) == 5
