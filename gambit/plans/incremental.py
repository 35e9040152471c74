"""Incremental batch jobs that keep persisted statistics current.

Both jobs keep their state in Parquet tables under one folder and commit a run
by appending to a small table (``sources`` or ``commits``) as its last step. Anything a
crashed run wrote before its commit is ignored by readers and overwritten by
the next run, so reruns never count anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit import schema
from gambit.operators import games as G
from gambit.operators import stats as S
from gambit.plans.workspace import read_or_empty, state_dir, table
from gambit.sources import stat_files as SF
from gambit.sources.archive import split_records


# ------------------------------------------------------- per-archive statistics

ARCHIVE_STATS_COLUMNS = ["archive", "month_start", *schema.STATS_COLUMNS]
SOURCES_DDL = "run long, archive string, pages long, checksum decimal(38,0)"


def refresh_archive_stats(spark: SparkSession, pages: DataFrame, catalog: DataFrame, folder: str) -> DataFrame:
    """Recompute the statistics of every archive whose pages differ from those of its last run.

    The table at ``folder/stats`` is partitioned by archive; only partitions
    of changed archives are replaced (dynamic partition overwrite), and each
    is recomputed from all of its pages, so the result does not depend on
    arrival order or times. A run is committed by appending, for each changed
    archive, the count and checksum of its pages' ids and arrival times to
    ``folder/sources``.
    """
    page = F.xxhash64("page_id", "received_at").cast("decimal(38,0)")
    current = pages.where("archive is not null").groupBy("archive").agg(F.count("*").alias("pages"), F.sum(page).alias("checksum"))
    known = read_or_empty(spark, f"{folder}/sources", SOURCES_DDL)
    seen = known.groupBy("archive").agg(F.max_by(F.struct("pages", "checksum"), "run").alias("seen"), F.max("run").alias("run"))
    state = current.join(seen, "archive", "left").select(
        (F.coalesce("run", F.lit(0)) + 1).alias("run"), "archive", "pages", "checksum", "seen"
    )
    # One row per monthly archive: small by construction.
    changed = state.where(~F.struct("pages", "checksum").eqNullSafe(F.col("seen"))).drop("seen").collect()
    if changed:
        # A list of names filters at the scan; a join would shuffle the text by archive.
        todo = pages.where(F.col("archive").isin([row["archive"] for row in changed]))
        stats = S.summed_stats(G.games_table(split_records(todo)), keys=["archive", *schema.KEYS])
        out = stats.join(catalog.select("archive", "month_start"), on="archive", how="left").select(*ARCHIVE_STATS_COLUMNS)
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("archive").parquet(f"{folder}/stats")
        spark.createDataFrame(changed, SOURCES_DDL).coalesce(1).write.mode("append").parquet(f"{folder}/sources")
    return read_archive_stats(spark, folder)


def read_archive_stats(spark: SparkSession, folder: str) -> DataFrame:
    stats = read_or_empty(spark, f"{folder}/stats", "month_start date, " + schema.STATS_DDL + ", archive string")
    return stats.select(*ARCHIVE_STATS_COLUMNS)


# ------------------------------------------------------- running consolidation


def merge_new_files(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Merge the statistics files not merged before into the maintained table.

    State: ``versions/v=N`` holds the merged sums after run N, ``files/v=N``
    the paths merged by run N, and ``commits`` the committed run numbers.
    A run reads the last committed version, adds the sums of lines whose
    file_path was never merged, writes version N+1 and commits it last. The
    merged table is small (one row per five-key group), so rewriting it per
    run costs far less than re-reading the files.
    """
    commits = read_or_empty(spark, f"{folder}/commits", "version long")
    last = commits.agg(F.coalesce(F.max("version"), F.lit(0)).alias("v")).first()["v"]
    merged_files = read_or_empty(spark, f"{folder}/files", "file_path string, v long").where(F.col("v") <= last)
    new_lines = lines.join(merged_files.select("file_path"), on="file_path", how="left_anti")
    new_sums = SF.parse_lines(new_lines).select(*schema.KEYS, *schema.MEASURES)
    previous = read_or_empty(spark, f"{folder}/versions", schema.STATS_DDL + ", v long").where(F.col("v") == last)
    merged = S.consolidate(previous.select(*schema.KEYS, *schema.MEASURES), new_sums)
    version = last + 1
    merged.write.mode("overwrite").parquet(f"{folder}/versions/v={version}")
    new_lines.select("file_path").distinct().write.mode("overwrite").parquet(f"{folder}/files/v={version}")
    spark.createDataFrame([(version,)], "version long").write.mode("append").parquet(f"{folder}/commits")
    return read_merged(spark, folder)


def read_merged(spark: SparkSession, folder: str) -> DataFrame:
    """The maintained consolidated statistics as of the last committed run."""
    commits = read_or_empty(spark, f"{folder}/commits", "version long")
    last = commits.agg(F.coalesce(F.max("version"), F.lit(0)).alias("v")).first()["v"]
    versions = read_or_empty(spark, f"{folder}/versions", schema.STATS_DDL + ", v long")
    return versions.where(F.col("v") == last).select(*schema.STATS_COLUMNS)


# ------------------------------------------------------- jobs over the tables


def monthly_stats_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Per-archive statistics kept under the session's checkpoint folder, refreshed in place."""
    state = state_dir(spark, "monthly_stats_refresh", folder)
    return refresh_archive_stats(spark, table(spark, folder, "pgn_pages"), table(spark, folder, "archive_catalog"), state)


def running_stats_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidated statistics maintained by merging each statistics file exactly once."""
    state = state_dir(spark, "running_stats_merge", folder)
    lines = table(spark, folder, "stat_lines").select("file_path", "line_no", "line")
    return merge_new_files(spark, lines, state)
