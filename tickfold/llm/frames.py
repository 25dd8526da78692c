"""Small helpers shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.session import job_dir, shared_dir

#: Words for exact matching: runs of ASCII letters, ASCII digits and any
#: character beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: What stands between them before capital letters are lower-cased.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder.

    Later reads come from files that every executor reaches, so neither a
    lost executor nor a second use computes it again.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


#: Folders of the tables to delete, inside ``dropping_tables``.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def written(df: DataFrame, *, keep: bool = False) -> DataFrame:
    """``df`` written once as a compressed table in the shared checkpoint folder.

    Unlike a checkpoint it tells Spark its size, so that joins with it are
    planned by that: a small table is sent to the others instead of exchanging both.
    With ``keep`` it outlives ``dropping_tables``.
    """
    path = job_dir(df.sparkSession, "table")
    if not keep and (made := _made.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, task_rows: int = 250_000) -> DataFrame:
    """``df`` written, and read again by one task for every so many rows.

    For narrow tables that shrink: with one task left, Spark joins and groups them
    without any exchange.
    """
    df = written(df)
    return df.coalesce(1 + df.count() // task_rows)


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let jobs started here delete their shuffle files as soon as they end.

    A job of many small steps, each stored, would otherwise leave the files of all
    of them on disk until the driver happens to collect its garbage.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def dropping_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``written`` makes here at the end, but those to keep.

    What is returned from here must not read them any more.
    """
    made: list[str] = []
    before = _made.set(made)
    try:
        yield
    finally:
        _made.reset(before)
        for name in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def free_names(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Working column names like ``names`` that ``df`` doesn't use."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        name = f"_{name}"
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        found.append(name)
    return found


def quoted(name: str) -> Column:
    """The column called exactly ``name``, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def without(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """The columns of ``df`` but those called like ``names`` in any case."""
    gone = {n.lower() for n in names}
    return [quoted(c) for c in df.columns if c.lower() not in gone]
