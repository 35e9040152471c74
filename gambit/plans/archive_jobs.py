"""Jobs over the raw PGN archive (table ``pgn_pages``).

Each job takes the Spark session and the folder holding the tables and returns
a DataFrame. Jobs that persist results (games table, quarantine, statistics
file, reports) write them below the session's checkpoint folder and return the
written data read back.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gambit import schema
from gambit.operators import games as G
from gambit.operators import reports as R
from gambit.operators import stats as S
from gambit.operators.ranking import rank_by
from gambit.plans.workspace import read_or_empty, run_dir, state_dir, table, written
from gambit.sinks import files
from gambit.sources import stat_files
from gambit.sources.archive import split_records, with_delimiter
from gambit.sources.pgn_files import read_pgn_files


def records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive records: page_id, archive, seq, record."""
    return split_records(table(spark, folder, "pgn_pages"))


def pgn_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per game record of every page, cut at ``[Event ``."""
    return records(spark, folder).select("page_id", "archive", "seq", "record")


def tag_values(spark: SparkSession, folder: str) -> DataFrame:
    """Opening, ECO, WhiteElo and BlackElo values of every record by the first-occurrence lookup."""
    return G.tag_values(records(spark, folder))


def tempo_class(spark: SparkSession, folder: str) -> DataFrame:
    """Speed class of every record from the speed word before its first ``]``."""
    return G.tempo_classes(records(spark, folder))


def player_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric ratings of every record (0 when unknown) with known-rating flags."""
    return G.player_ratings(records(spark, folder))


def rating_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Average-rating band and rating-gap class of every record with usable ratings."""
    return G.rating_classes(records(spark, folder))


def game_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """White's score of every record by substring search, with one-hot outcome counts."""
    return G.game_outcomes(records(spark, folder))


def game_header_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Game id, players, Result tag, UTC start time, time control and termination per record."""
    return G.header_fields(records(spark, folder))


def games_table(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed games, read from the columnar games table (written with its quarantine)."""
    return games(spark, folder).select(*G.GAME_COLUMNS)


def malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records that cannot be classified, read from the quarantine side of the games table."""
    return quarantine(spark, folder)


def stored_once(spark: SparkSession, folder: str, name: str, build: Callable[[DataFrame, str], StructType]) -> DataFrame:
    """Table ``name`` derived from the archive pages, written once for each state of their files.

    The table lies in a folder named after the paths, sizes and times of change of
    the files, so later sessions find it and a changed archive gets a new one.
    ``build`` gets the pages and the path, and returns the columns. A run writes to a folder of its own and
    then records it, so a failed run leaves nothing that others would read.
    """
    pages = table(spark, folder, "pgn_pages")
    files_now = pages.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    count, checksum = files_now.agg(F.count("*"), F.sum(F.xxhash64(*files_now.columns).cast("decimal(38,0)"))).first()
    finished = f"{state_dir(spark, name, folder)}/{count}-{checksum}"
    done = read_or_empty(spark, finished, "path string, columns string").first()
    if done is None:
        path = run_dir(spark, name)
        done = path, build(pages, path).json()
        spark.createDataFrame([done], "path string, columns string").coalesce(1).write.mode("overwrite").parquet(finished)
    path, columns = done
    return spark.read.schema(StructType.fromJson(json.loads(columns))).parquet(path)


def catalogued(spark: SparkSession, folder: str) -> DataFrame:
    """Every archive record with all derived columns, read from the games table (``games.materialize``).

    Column ``status`` is ``game`` or ``malformed``.
    """
    return stored_once(spark, folder, "games", lambda pages, path: G.materialize(split_records(pages), path))


def games(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed games with header fields and every derived column."""
    return catalogued(spark, folder).where(F.col("status") == "game").drop("status", "record")


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed records with the first failing reason and the record text."""
    bad = catalogued(spark, folder).where(F.col("status") == "malformed")
    return bad.select("page_id", "seq", "archive", "reason", "record")


def _check_malformed(quarantined: DataFrame, on_malformed: str) -> None:
    """Raise when ``on_malformed`` is ``fail`` and any record was quarantined."""
    if on_malformed not in ("quarantine", "fail"):
        raise ValueError(f"on_malformed must be 'quarantine' or 'fail', not {on_malformed!r}")
    if on_malformed == "fail":
        first = quarantined.select("reason").limit(1).collect()
        if first:
            raise ValueError(f"malformed record in the archive ({first[0]['reason']}); see the quarantine table")


def archive_opening_stats(
    spark: SparkSession, folder: str, out: str | None = None, on_malformed: str = "quarantine"
) -> DataFrame:
    """Statistics per five-key group, written as a table and as the statistics file.

    The records are classified once into the games table (``catalogued``);
    this job writes ``quarantine`` and ``stats`` (Parquet) and ``stats_file``
    (one pipe-delimited text file ascending by count) below ``out``,
    overwriting an earlier run. ``on_malformed="fail"`` stops the job after
    writing the quarantine if any record is malformed.
    """
    out = out or run_dir(spark, "archive_opening_stats")
    quarantined = written(quarantine(spark, folder), f"{out}/quarantine")
    _check_malformed(quarantined, on_malformed)
    S.opening_stats(games(spark, folder)).write.mode("overwrite").parquet(f"{out}/stats")
    stats = spark.read.parquet(f"{out}/stats")
    files.write_stats_file(stats, f"{out}/stats_file")
    return stats


def opening_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics per five-key group of the archive's games."""
    return S.opening_stats(games(spark, folder))


def archive_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Records and those containing 1-0, 0-1 and 1/2-1/2, in one pass."""
    return S.outcome_summary(records(spark, folder))


def archive_stats_file_text(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the statistics file (header first), also written as one file."""
    out = run_dir(spark, "stats_file")
    lines = written(files.stats_file_lines(opening_stats(spark, folder)), f"{out}/lines")
    files.write_lines(lines, f"{out}/file", ["line_no"])
    return lines


def frequent_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Five-key groups with more than 100 games."""
    return S.opening_stats(games(spark, folder), more_than=schema.REPORT_MIN_GAMES)


def stats_by_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Groups with popularity_rank = 1 + groups with a strictly smaller count."""
    stats = opening_stats(spark, folder).select(*schema.KEYS, "game_count", "average_score")
    return rank_by(stats, "game_count", name="popularity_rank", dtype="long")


def stats_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the statistics file to a folder, then decode it from that folder."""
    path = run_dir(spark, "stats_roundtrip")
    files.write_stats_file(opening_stats(spark, folder), path)
    lines = stat_files.read_stat_files(spark, path)
    return stat_files.parse_lines(lines, quoted=True).select(*schema.KEYS, *schema.MEASURES)


def opening_performance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Openings with more than 100 games ranked by average score; report written."""
    out = run_dir(spark, "opening_report")
    report = written(R.opening_report(games(spark, folder)), f"{out}/rows")
    files.write_opening_report(report, f"{out}/report")
    return report


def tempo_performance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Openings ranked within each named tempo, with headings; report written."""
    out = run_dir(spark, "tempo_report")
    report = written(R.tempo_report(games(spark, folder)), f"{out}/rows")
    files.write_tempo_report(report, f"{out}/report")
    return report


TAG_LINE = r'^\[([A-Za-z0-9_]+) "(.*)"\]$'


def tag_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag name: records holding it, tag lines, and lines with empty values."""
    recs = with_delimiter(records(spark, folder))
    lines = F.transform(F.split(F.col("record"), "\n", -1), lambda ln: F.regexp_replace(ln, "\r$", ""))
    tagged = F.filter(
        F.transform(
            lines,
            lambda ln: F.struct(
                F.regexp_extract(ln, TAG_LINE, 1).alias("tag"),
                (F.regexp_extract(ln, TAG_LINE, 2) == "").alias("empty"),
            ),
        ),
        lambda t: t["tag"] != "",
    )
    names = F.transform(tagged, lambda t: t["tag"])
    marked = F.transform(
        tagged,
        lambda t, i: F.struct(
            t["tag"].alias("tag"),
            t["empty"].alias("empty"),
            (F.array_position(names, t["tag"]) == i + 1).alias("first"),
        ),
    )
    exploded = recs.select(F.explode(marked).alias("t")).select("t.*")
    return exploded.groupBy("tag").agg(
        F.count_if("first").alias("records"),
        F.count(F.lit(1)).alias("occurrences"),
        F.count_if("empty").alias("empty_values"),
    )


def pgn_file_stats(
    spark: SparkSession, paths: str | list[str], out: str, on_malformed: str = "quarantine"
) -> DataFrame:
    """Opening statistics of raw PGN files, written like the archive job.

    Writes the statistics table and file and the quarantine below ``out``;
    records are read from the files split at ``[Event `` by many tasks.
    ``on_malformed="fail"`` stops after the quarantine if it is not empty.
    """
    classified = G.classify(read_pgn_files(spark, paths))
    quarantined = written(G.malformed_from(classified, extra=("archive", "record_id")), f"{out}/quarantine")
    _check_malformed(quarantined, on_malformed)
    S.opening_stats(G.games_from(classified, extra=("archive", "record_id"))).write.mode("overwrite").parquet(
        f"{out}/stats"
    )
    stats = spark.read.parquet(f"{out}/stats")
    files.write_stats_file(stats, f"{out}/stats_file")
    return stats


def pgn_file_outcomes(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Records of raw PGN files and those containing 1-0, 0-1 and 1/2-1/2, in one pass."""
    return S.outcome_summary(read_pgn_files(spark, paths))
