"""Helpers that several corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescout.workspace import new_run_dir, shared_dir, ship_package

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
#: A term is a run of ASCII letters and digits and of all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Maps the bytes of a text to lower case, and those that part terms to spaces.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) \
    + bytes(range(128, 256))


def text_or_empty(name: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once.

    Inside a higher-order function Spark evaluates an outer expression anew for every element;
    a lambda variable is evaluated once.
    """
    return F.transform(F.array(value), use)[0]


@contextmanager
def constant(rows: DataFrame) -> Iterator[Column]:
    """The only value of a one-row DataFrame as a constant in other DataFrames' expressions.

    It passes through a SQL variable, because higher-order functions take no subqueries. The
    variable is dropped at the end of the block, as it fills the driver's memory; DataFrames that
    were built in the block keep the value.
    """
    spark = rows.sparkSession
    name = f"constant_{uuid.uuid4().hex}"
    spark.sql(f"DECLARE VARIABLE {name} {rows.schema[0].dataType.simpleString()}")
    try:
        spark.sql(f"SET VARIABLE {name} = (SELECT * FROM {{rows}})", rows=rows)
        yield F.expr(name)
    finally:
        spark.sql(f"DROP TEMPORARY VARIABLE {name}")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: Column) -> Column:
    """All words of a text in order."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to the session's shared folder and read it back.

    This cuts the lineage, keeps the rows when executors are lost, and gives later joins the
    table's true size.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepare_workers(df: DataFrame) -> None:
    """Make this package's functions available to Python workers, and set the shared folder."""
    ship_package(df.sparkSession)
    shared_dir(df.sparkSession)


def connected_components(links: DataFrame) -> DataFrame:
    """The connected component of every node of an undirected graph.

    ``links`` has two columns ``a`` and ``b`` of one orderable type. The result has one row
    for each linked node: ``node`` and ``root``, the smallest node of its component.

    Each pass hangs a node's larger neighbours on its smallest neighbour, then its smaller
    neighbours on the smallest of them. This ends with one star for each component after a
    number of passes that grows with the logarithm of the longest chain. A pass moves no more
    rows than there are links.
    """
    shared_dir(links.sparkSession)
    links = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        hung = (both.where("b > a").join(least, "a")
                .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        links = (hung.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a <> b").union(least.select("a", "least")).distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
