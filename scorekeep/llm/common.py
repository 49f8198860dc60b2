"""Pieces that the corpus operators share: word splitting, folders of tables, lineage cuts."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekeep.session import ensure_checkpoint_dir, output_dir
from scorekeep.sources.files import read_table

# Words are runs of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The documents of a folder, or only the named columns of them."""
    docs = read_table(spark, folder, "documents")
    return docs.select(*columns) if columns else docs


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def word_count(text: Column) -> Column:
    """How many words a text has, as a long; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def with_results(row: str, df: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Unpack the struct column ``row`` and append ``results``; a result replaces an input column of its name."""
    taken = {name.lower() for name in results}
    kept = [F.col(row)[name].alias(name) for name in df.schema[row].dataType.names if name.lower() not in taken]
    return df.select(*kept, *[c.alias(name) for name, c in results.items()])


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from the written rows."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored_model(model: PipelineModel) -> PipelineModel:
    """A fitted model as read back from the shared folder.

    A freshly fitted one holds its training summary and so the session, which
    can't be sent to executors once the session has observed a query.
    """
    path = output_dir(SparkSession.active(), "models")
    model.write().save(path)
    return PipelineModel.load(path)
