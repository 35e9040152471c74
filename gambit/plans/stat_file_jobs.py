"""Jobs over statistics files of earlier runs (table ``stat_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit import schema
from gambit.functions import pgn
from gambit.operators import reports as R
from gambit.operators import stats as S
from gambit.plans import archive_jobs
from gambit.plans.workspace import run_dir, table, written
from gambit.sinks import files
from gambit.sources import stat_files as SF


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "stat_lines").select("file_path", "line_no", "line")


def stat_line_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded data lines of every file, copies included."""
    return SF.parse_lines(lines(spark, folder))


def stat_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable lines with the reason, written to a quarantine table."""
    bad = SF.quarantine_lines(lines(spark, folder))
    path = run_dir(spark, "stat_line_quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def consolidate_lines(
    spark: SparkSession, stat_lines: DataFrame, out: str | None = None, quoted: bool = False
) -> DataFrame:
    """Consolidated statistics of the given lines, with quarantine and file written.

    Writes ``quarantine`` (Parquet), ``stats`` (Parquet) and ``stats_file``
    (pipe-delimited, header first, quoted keys) below ``out``. ``quoted`` reads
    quoted keys, as in the files that this library writes.
    """
    out = out or run_dir(spark, "consolidate")
    classified = SF.classify_lines(stat_lines, quoted=quoted)
    classified.where(F.col("kind") == SF.BAD).select("file_path", "line_no", "reason", "fields", "line").write.mode(
        "overwrite"
    ).parquet(f"{out}/quarantine")
    parsed = classified.where(F.col("kind") == SF.DATA)
    S.consolidate(parsed).write.mode("overwrite").parquet(f"{out}/stats")
    stats = spark.read.parquet(f"{out}/stats")
    files.write_stats_file(stats, f"{out}/stats_file")
    return stats


def consolidate_stats_files(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the measures of every file's lines per five keys; averages recomputed."""
    return consolidate_lines(spark, lines(spark, folder))


def consolidate_stat_folder(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Consolidate every statistics file found under a folder or glob of files."""
    return consolidate_lines(spark, SF.read_stat_files(spark, path), out, quoted=True)


def monthly_files_consolidation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write one statistics file per monthly archive, then consolidate the files of that folder.

    Equals the statistics of the whole archive. Below ``out`` lie the monthly files,
    and ``consolidated`` with the merged table, its file and the quarantine.
    """
    out = out or run_dir(spark, "monthly_files")
    monthly = written(S.summed_stats(archive_jobs.games(spark, folder), keys=["archive", *schema.KEYS]), f"{out}/monthly_stats")
    files.write_archive_stats_files(monthly, f"{out}/monthly_files")
    return consolidate_stat_folder(spark, f"{out}/monthly_files/*OpeningsFile", f"{out}/consolidated")


def copied_stats_files(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics files whose exact content is stored under more than one path."""
    return SF.copied_files(lines(spark, folder))


def consolidate_distinct_files(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidation counting each distinct file content once."""
    kept = SF.distinct_file_lines(lines(spark, folder))
    return S.consolidate(SF.parse_lines(kept))


def stats_invariant_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded statistics lines whose counts disagree with each other or are negative."""
    return SF.invariant_violations(SF.parse_lines(lines(spark, folder)))


def stats_file_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per statistics file: month, lines, decoded and quarantined lines, games, header."""
    return SF.file_coverage(lines(spark, folder))


def consolidated(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidated statistics, computed lazily (nothing written)."""
    return S.consolidate(SF.parse_lines(lines(spark, folder)))


def consolidated_opening_report(spark: SparkSession, folder: str) -> DataFrame:
    """Openings ranked by average score over the consolidated statistics files; report written."""
    out = run_dir(spark, "consolidated_opening_report")
    report = written(R.opening_report(consolidated(spark, folder)), f"{out}/rows")
    files.write_opening_report(report, f"{out}/report")
    return report


def consolidated_tempo_report(spark: SparkSession, folder: str) -> DataFrame:
    """Openings ranked within each named tempo over the consolidated files, with headings; report written."""
    out = run_dir(spark, "consolidated_tempo_report")
    report = written(R.tempo_report(consolidated(spark, folder)), f"{out}/rows")
    files.write_tempo_report(report, f"{out}/report")
    return report


def stats_vs_archive_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and group: stored games and score against the archive's."""
    keys = ["month", *schema.KEYS]
    parsed = SF.parse_lines(lines(spark, folder)).withColumn("month", SF.file_month("file_path"))
    stored = parsed.groupBy(*keys).agg(
        F.sum("game_count").alias("stored_games"), F.sum("score").alias("stored_score")
    )
    games = archive_jobs.games(spark, folder).withColumn("month", pgn.archive_month("archive"))
    archived = games.groupBy(*keys).agg(
        F.sum("game_count").alias("archive_games"), F.sum("score").alias("archive_score")
    )
    archived = archived.select(*[F.col(k).alias("_a_" + k) for k in keys], "archive_games", "archive_score")
    months = stored.select("month").distinct().join(
        archived.select(F.col("_a_month").alias("month")).distinct(), on="month"
    )
    stored = stored.join(months, on="month", how="left_semi")
    archived = archived.join(months.withColumnRenamed("month", "_a_month"), on="_a_month", how="left_semi")
    cond = [F.col(k).eqNullSafe(F.col("_a_" + k)) for k in keys]
    joined = stored.join(archived, on=cond, how="full")
    return joined.select(
        *[F.coalesce(F.col(k), F.col("_a_" + k)).alias(k) for k in keys],
        F.coalesce("stored_games", F.lit(0)).cast("long").alias("stored_games"),
        F.coalesce("archive_games", F.lit(0)).cast("long").alias("archive_games"),
        F.coalesce("stored_score", F.lit(0.0)).alias("stored_score"),
        F.coalesce("archive_score", F.lit(0.0)).alias("archive_score"),
    ).where(F.col("stored_games") != F.col("archive_games"))
