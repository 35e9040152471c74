"""Raw PGN archive files: one record per game, straight from the text files.

Spark's text source splits the files at ``[Event `` (``lineSep``), so a
multi-gigabyte monthly archive is read by many tasks in parallel: Hadoop's
line reader continues a record across split boundaries, so no game is lost
or read twice. Plain and bzip2 files split; gzip files are read whole per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit import schema


def read_pgn_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Records of PGN files: (archive, record_id, record).

    ``archive`` is the file's base name, or the name of its folder
    ``archive=<name>`` as ``write_pgn_archives`` writes it; ``record_id`` is unique and increases
    with the position in the file (not consecutive). Pieces of at most one
    character or of white space only (such as the text before a file's first
    game) are dropped, as for archive pages.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    text = spark.read.text(paths, lineSep=schema.GAME_DELIMITER)
    return (
        text.where((F.length("value") > 1) & F.col("value").rlike(r"\S"))
        .select(
            F.regexp_extract(F.input_file_name(), r"([^/=]*)(/part-[^/]*)?$", 1).alias("archive"),
            F.monotonically_increasing_id().alias("record_id"),
            F.col("value").alias("record"),
        )
    )
