"""Incremental jobs: arrival in rounds, reruns and restarts give the batch result."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from gambit import schema
from gambit.operators import games as G
from gambit.operators import stats as S
from gambit.plans import incremental as I
from gambit.plans.workspace import table
from gambit.sources import stat_files as SF
from gambit.sources.archive import split_records
from tests.fixtures import page_text, pages


def rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_monthly_refresh_in_rounds_equals_batch(spark, sf0001, scratch_dir):
    archive_pages = table(spark, sf0001, "pgn_pages")
    catalog = table(spark, sf0001, "archive_catalog")
    cut = archive_pages.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    state = os.path.join(scratch_dir, "refresh")
    I.refresh_archive_stats(spark, archive_pages.where(F.col("received_at") <= cut), catalog, state)
    I.refresh_archive_stats(spark, archive_pages, catalog, state)
    result = I.refresh_archive_stats(spark, archive_pages, catalog, state)  # a rerun changes nothing
    batch = S.summed_stats(G.games_table(split_records(archive_pages)), keys=["archive", *schema.KEYS])
    assert rows(result, ["archive", *schema.STATS_COLUMNS]) == rows(batch, ["archive", *schema.STATS_COLUMNS])
    assert result.where(F.col("month_start").isNull()).count() == 0
    total = S.consolidate(result)
    whole = S.opening_stats(G.games_table(split_records(archive_pages)))
    assert rows(total, schema.STATS_COLUMNS) == rows(whole, schema.STATS_COLUMNS)


def test_monthly_refresh_counts_pages_with_equal_and_older_times(spark, scratch_dir):
    """Made-up pages: the second arrives at the same time as the first, the third is dated before both."""
    times = F.when(F.col("number") < 2, F.lit("2017-08-02")).otherwise(F.lit("2017-08-01")).cast("timestamp")
    order = F.row_number().over(Window.orderBy("page_id")) - 1
    all_pages = pages(spark, [page_text()] * 3).withColumn("number", order).withColumn("received_at", times)
    catalog = all_pages.select("archive", F.lit("2017-07-01").cast("date").alias("month_start")).distinct()
    counted = []
    for last in range(3):
        result = I.refresh_archive_stats(spark, all_pages.where(F.col("number") <= last).drop("number"), catalog, f"{scratch_dir}/times")
        counted.append(result.agg(F.sum("game_count")).first()[0])
    assert counted[0] > 0 and counted == [counted[0] * n for n in (1, 2, 3)]


def test_running_merge_counts_each_file_once(spark, sf001, scratch_dir):
    lines = table(spark, sf001, "stat_lines").select("file_path", "line_no", "line")
    paths = sorted(r[0] for r in lines.select("file_path").distinct().collect())
    state = os.path.join(scratch_dir, "merge")
    half = paths[: len(paths) // 2]
    I.merge_new_files(spark, lines.where(F.col("file_path").isin(half)), state)
    I.merge_new_files(spark, lines, state)
    merged = I.merge_new_files(spark, lines, state)  # nothing new: unchanged
    batch = S.consolidate(SF.parse_lines(lines))
    assert rows(merged, schema.STATS_COLUMNS) == rows(batch, schema.STATS_COLUMNS)


def test_running_merge_ignores_an_uncommitted_run(spark, sf001, scratch_dir):
    lines = table(spark, sf001, "stat_lines").select("file_path", "line_no", "line")
    state = os.path.join(scratch_dir, "merge2")
    first = I.merge_new_files(spark, lines, state)
    expected = rows(first, schema.STATS_COLUMNS)
    # A run that wrote a new version but stopped before its commit.
    first.write.mode("overwrite").parquet(f"{state}/versions/v=2")
    assert rows(I.read_merged(spark, state), schema.STATS_COLUMNS) == expected
    again = I.merge_new_files(spark, lines, state)
    assert rows(again, schema.STATS_COLUMNS) == expected
