"""Reading PGN archives: pages of archive text, split into one record per game."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit import schema


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read one Parquet table."""
    return spark.read.parquet(path)


def split_records(pages: DataFrame, text: str = "text", keep: tuple[str, ...] = ("page_id", "archive")) -> DataFrame:
    """One row per game record of each page.

    The page text is cut at every ``[Event `` (bracket, Event, one space) and
    the delimiter is removed, so ``[EventDate`` never cuts. Pieces of at most
    one character, or of white space only, are dropped. ``seq`` is the 1-based
    position among the page's kept pieces; ``record`` is the piece verbatim.

    The cut and the filter run per page inside one projection, so a page's
    records never leave the task that holds the page. Callers may repartition
    a small input of few large row groups by page first.
    """
    pieces = F.split(F.col(text), re.escape(schema.GAME_DELIMITER), -1)
    # A piece is blank unless some character is not white space; the search
    # stops at the first such character, normally the piece's first.
    kept = F.filter(pieces, lambda p: (F.length(p) > 1) & p.rlike(r"\S"))
    return pages.select(*keep, F.posexplode(kept).alias("pos", "record")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("seq"), "record"
    )


def with_delimiter(records: DataFrame) -> DataFrame:
    """Put the removed ``[Event `` back in front of each record."""
    return records.withColumn("record", F.concat(F.lit(schema.GAME_DELIMITER), F.col("record")))
