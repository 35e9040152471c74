"""Text sinks: the pipe-delimited statistics file and the ranked reports.

Each sink writes one Spark output folder holding a single part file, since
these outputs are read as one file. Their size is bounded by the number of
groups (statistics) or of openings with more than 100 games (reports), not by
the number of games, so the one writing task stays small at any input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit import schema
from gambit.operators.ranking import position_by
from gambit.operators.reports import tempo_order


def java_double(c: Column) -> Column:
    """A double as Java prints it (``3.0``, ``0.3333333333333333``, ``1.5E7``).

    Spark's cast to string follows Java's formatting; a NULL average (a group
    of zero games) prints as ``NaN``, as a Java division by zero would.
    """
    return F.coalesce(c.cast("double").cast("string"), F.lit("NaN"))


def quoted_key(c: Column) -> Column:
    """A key enclosed in double quotes (inner quotes doubled) if it holds ``|`` or ``"``."""
    return F.when(
        c.contains("|") | c.contains('"'),
        F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')),
    ).otherwise(c)


def stats_line(stats: DataFrame) -> Column:
    """The file line of a statistics row: keys, then the ten numbers, by ``|``."""
    keys = [quoted_key(F.col(k)) for k in schema.KEYS]
    numbers = [java_double(F.col(c)) for c in schema.STATS_COLUMNS[len(schema.KEYS):]]
    return F.concat_ws("|", *keys, *numbers)


def stats_file_lines(stats: DataFrame) -> DataFrame:
    """All lines of the statistics file: (line_no, line), header as line 1.

    Data lines ascend by game count; ties are ordered by the keys. Positions
    come from the count histogram plus a numbering within each count, so no
    single task sorts all groups.
    """
    data = position_by(stats, ["game_count", *schema.KEYS], name="_pos").select(
        (F.col("_pos") + 1).cast("long").alias("line_no"), stats_line(stats).alias("line")
    )
    header = stats.sparkSession.createDataFrame([(1, schema.STATS_FILE_HEADER)], "line_no long, line string")
    return header.unionByName(data)


def write_lines(lines: DataFrame, path: str, order: list[Column | str]) -> None:
    """Write ``line`` values as one text file in ``order`` (overwrites ``path``)."""
    lines.repartition(1).sortWithinPartitions(*order).select("line").write.mode("overwrite").text(path)


def write_stats_file(stats: DataFrame, path: str) -> None:
    """Write statistics as one pipe-delimited file with the header first.

    Lines ascend by game count (ties by keys); the header sorts first with a
    count of -1. One exchange into the single writing task, then its sort.
    """
    header = stats.sparkSession.createDataFrame(
        [(-1, schema.STATS_FILE_HEADER)], "game_count long, line string"
    ).select("game_count", *[F.lit(None).cast("string").alias(k) for k in schema.KEYS], "line")
    data = stats.select("game_count", *schema.KEYS, stats_line(stats).alias("line"))
    write_lines(header.unionByName(data), path, ["game_count", *schema.KEYS])


def write_archive_stats_files(stats: DataFrame, path: str) -> None:
    """Write one statistics file per ``archive``, as ``<path>/file=<archive>OpeningsFile``.

    Each has its header and its lines ascending by game count. A file holds the
    groups of one archive, so one task writes it; different files are written side by
    side. Files of other archives at ``path`` are removed.
    """
    name = F.concat("archive", F.lit("OpeningsFile")).alias("file")
    lines = stats.select(name, "game_count", *schema.KEYS, stats_line(stats).alias("line"))
    headers = stats.select(name).distinct().select("file", F.lit(-1).cast("long").alias("game_count"), F.lit(schema.STATS_FILE_HEADER).alias("line"))
    rows = lines.unionByName(headers, allowMissingColumns=True)
    ordered = rows.repartition("file").sortWithinPartitions("file", "game_count", *schema.KEYS)
    ordered.select("file", "line").write.mode("overwrite").partitionBy("file").text(path)


def write_pgn_archives(records: DataFrame, path: str) -> None:
    """Write ``record`` texts as one PGN archive per ``archive``, in the order of ``at``.

    An archive is a folder ``<path>/archive=<name>`` of part files that follow each
    other by name, so a month of any size is written by many tasks. Archives at
    ``path`` that have records here are replaced, others stay.
    """
    text = F.regexp_replace("record", r"[\r\n]+\z", "").alias("value")
    ordered = records.repartitionByRange("archive", "at", "record").sortWithinPartitions("archive", "at", "record")
    writer = ordered.select("archive", text).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.option("lineSep", "\n\n").partitionBy("archive").text(path)


def write_opening_report(report: DataFrame, path: str) -> None:
    """Write report lines by ascending rank, lowest score first."""
    write_lines(report, path, ["rank", "average_score", "opening"])


def write_tempo_report(report: DataFrame, path: str) -> None:
    """Write the sectioned report: sections in tempo order, each heading first."""
    ordered = report.withColumn("_section", tempo_order(F.col("tempo")))
    write_lines(ordered, path, ["_section", "rank", "average_score", "opening"])
