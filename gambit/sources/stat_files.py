"""Statistics files written by earlier runs: decoding, quarantine, coverage.

A statistics file is pipe-delimited text: the five keys, the stored average
score, the seven additive measures with two stored rating averages among them.
Lines arrive as rows of (file_path, line_no, line), either from a table or
from reading a folder of files (``read_stat_files``). Decoding is a pure
projection, so it pipelines with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit import schema
from gambit.functions import pgn

# Line kinds, one per line.
HEADER, SHORT, DATA, BAD = "header", "short", "data", "bad"


def read_stat_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of every statistics file under ``paths`` (a folder, file or glob).

    Returns (file_path, line_no, line). Line numbers come from each line's
    position in its file, so every file is read whole by one task; statistics
    files are bounded by the number of groups of a run, far below a split.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    whole = spark.read.option("wholetext", True).text(paths)
    lines = F.split(F.col("value"), "\n", -1)
    # A final line end does not start another line.
    trimmed = F.when(F.col("value").endswith("\n"), F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)
    return whole.select(F.input_file_name().alias("file_path"), F.posexplode(trimmed).alias("pos", "line")).select(
        "file_path", (F.col("pos") + 1).cast("long").alias("line_no"), "line"
    )


def _fields_plain(line: Column) -> Column:
    return F.split(line, r"\|", -1)


def _fields_quoted(line: Column) -> Column:
    """Fields of a line that may hold double-quoted keys (inner quotes doubled)."""
    # Each match starts at a separator, so none is empty: a leading separator is
    # added for the first field.
    raw = F.regexp_extract_all(F.concat(F.lit("|"), line), F.lit(r'\|("(?:[^"]|"")*"|[^|]*)'), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.regexp_replace(F.substr(f, F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def classify_lines(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """Every statistics-file line with its kind, field count and decoded values.

    kind is ``header`` (holds ``opening|eco|tempo``), ``short`` (10 characters
    or fewer), ``data`` (15 fields whose measure fields are decimal numbers) or
    ``bad``; for a bad line ``reason`` is ``field_count`` or ``bad_number``.
    The stored averages (fields 6, 12 and 13) are never read. ``quoted``
    honours double-quoted keys, as this library writes them.
    """
    line = F.col("line")
    fields = _fields_quoted(line) if quoted else _fields_plain(line)
    with_fields = lines.withColumn("_f", fields)
    f = F.col("_f")
    nums_ok = None
    for pos in schema.FILE_MEASURE_POSITIONS.values():
        ok = pgn.is_decimal(f.getItem(pos))
        nums_ok = ok if nums_ok is None else (nums_ok & ok)
    n = F.size(f)
    reason = F.when(n != schema.FILE_FIELDS, F.lit("field_count")).when(~nums_ok, F.lit("bad_number"))
    kind = (
        F.when(line.contains(schema.HEADER_MARK), F.lit(HEADER))
        .when(F.length(line) <= 10, F.lit(SHORT))
        .when(reason.isNull(), F.lit(DATA))
        .otherwise(F.lit(BAD))
    )
    decoded = {k: f.getItem(i) for i, k in enumerate(schema.KEYS)}
    for name, pos in schema.FILE_MEASURE_POSITIONS.items():
        value = F.trim(f.getItem(pos)).try_cast("double")
        decoded[name] = value.cast("long") if name in schema.COUNT_MEASURES else value
    is_data = kind == DATA
    return with_fields.select(
        *[c for c in lines.columns],
        kind.alias("kind"),
        F.when(kind == BAD, reason).alias("reason"),
        n.cast("int").alias("fields"),
        *[F.when(is_data, c).alias(name) for name, c in decoded.items()],
    )


def parse_lines(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """Decoded data lines: file_path, line_no, five keys and seven measures."""
    c = classify_lines(lines, quoted)
    return c.where(F.col("kind") == DATA).select("file_path", "line_no", *schema.KEYS, *schema.MEASURES)


def quarantine_lines(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """Lines kept by the header and length filters that cannot be decoded."""
    c = classify_lines(lines, quoted)
    return c.where(F.col("kind") == BAD).select("file_path", "line_no", "reason", "fields", "line")


def file_month(path: Column | str) -> Column:
    """The ``YYYY-MM`` right before ``OpeningsFile`` in a path, NULL if absent."""
    path = F.col(path) if isinstance(path, str) else path
    m = F.regexp_extract(path, r"(\d{4}-\d{2})OpeningsFile", 1)
    return F.when(m != "", m)


def file_coverage(lines: DataFrame) -> DataFrame:
    """Per file: month, all lines, decoded and quarantined lines, games, header."""
    c = classify_lines(lines)
    return c.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == DATA).alias("data_lines"),
        F.count_if(F.col("kind") == BAD).alias("bad_lines"),
        F.coalesce(F.sum("game_count"), F.lit(0)).cast("long").alias("games"),
        F.bool_or(F.col("kind") == HEADER).alias("has_header"),
    ).select("file_path", file_month("file_path").alias("month"), "lines", "data_lines", "bad_lines", "games", "has_header")


def invariant_violations(parsed: DataFrame) -> DataFrame:
    """Decoded lines whose counts disagree: count_sum, score_sum, negative."""
    w, d, b = F.col("white_win_count"), F.col("draw_count"), F.col("black_win_count")
    count_sum = F.col("game_count") != (w + d + b)
    score_sum = F.col("score") != (w.cast("double") + d.cast("double") / 2)
    negative = None
    for m in schema.MEASURES:
        neg = F.col(m) < 0
        negative = neg if negative is None else (negative | neg)
    names = F.concat_ws(
        ",",
        F.when(count_sum, F.lit("count_sum")),
        F.when(score_sum, F.lit("score_sum")),
        F.when(negative, F.lit("negative")),
    )
    return parsed.select("file_path", "line_no", names.alias("violations")).where(F.col("violations") != "")


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: line count and an order-sensitive content fingerprint.

    Two independent 64-bit hashes of (line_no, line) are summed exactly as
    decimals, so the fingerprint is one pass of partial aggregation; files
    with equal contents get equal fingerprints.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(20,0)")
    h2 = F.xxhash64(F.col("line"), F.lit("|"), F.col("line_no")).cast("decimal(20,0)")
    return lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(h1).alias("_h1"),
        F.sum(h2).alias("_h2"),
        F.sum(F.length("line")).alias("_chars"),
    )


def copied_files(lines: DataFrame) -> DataFrame:
    """Files whose content equals another file's, with their group's smallest path.

    Candidates share a fingerprint; each candidate is then checked line by
    line against its group's smallest path (one comparison per member, never
    all pairs), so only exactly equal contents are reported.
    """
    fp = file_fingerprints(lines)
    key = ["lines", "_h1", "_h2", "_chars"]
    groups = fp.groupBy(*key).agg(F.min("file_path").alias("group_path"), F.count(F.lit(1)).alias("_members"))
    members = fp.join(groups.where(F.col("_members") > 1), on=key).select("file_path", "group_path", "lines")
    # Line-by-line check of each member against its group's smallest path.
    mine = lines.join(members.select("file_path", "group_path"), on="file_path")
    representatives = members.select(F.col("group_path").alias("file_path")).distinct()
    theirs = lines.join(representatives, on="file_path", how="left_semi").select(
        F.col("file_path").alias("group_path"), F.col("line_no"), F.col("line").alias("_group_line")
    )
    checked = (
        mine.join(theirs, on=["group_path", "line_no"], how="left")
        .groupBy("file_path", "group_path")
        .agg(F.count_if(F.col("line") == F.col("_group_line")).alias("_same"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_same") == F.col("_n"))
    )
    equal = members.join(checked.select("file_path"), on="file_path")
    # Re-derive group sizes from the verified members only.
    sizes = equal.groupBy("group_path").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    return equal.join(sizes, on="group_path").where(F.col("copies") > 1).select(
        "file_path", "group_path", "copies", F.col("lines").cast("long").alias("lines")
    )


def distinct_file_lines(lines: DataFrame) -> DataFrame:
    """Lines of every file, keeping only the smallest path of each group of copies."""
    copies = copied_files(lines).where(F.col("file_path") != F.col("group_path")).select("file_path")
    return lines.join(copies, on="file_path", how="left_anti")
