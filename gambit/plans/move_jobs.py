"""Jobs about the moves of the archive's games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gambit.operators import games as G
from gambit.operators import moves as M
from gambit.plans.archive_jobs import stored_once
from gambit.plans.workspace import run_dir, written
from gambit.sources.archive import split_records

#: What questions about moves ask of a game besides its moves.
GAME_COLUMNS = [
    "page_id",
    "seq",
    "game_id",
    "started_at",
    "opening",
    "eco",
    "tempo",
    "time_control",
    "score",
    "white_win_count",
    "draw_count",
    "black_win_count",
    "reason",
]


def _write_moves(pages: DataFrame, path: str) -> StructType:
    # Reading moves costs far more than moving the texts, and a file may be a single row group, which one task would read alone.
    pages = pages.select("page_id", "archive", "text").hint("rebalance", "page_id")
    rows = M.with_moves(G.game_rows(split_records(pages))).select(*GAME_COLUMNS, "moves", "clocks")
    rows.write.parquet(path)
    return rows.schema


def played(spark: SparkSession, folder: str) -> DataFrame:
    """Every archive record with its ``moves`` and ``clocks``, malformed ones (with a ``reason``) included."""
    return stored_once(spark, folder, "moves", _write_moves)


def game_moves(spark: SparkSession, folder: str) -> DataFrame:
    """One row per half-move of every archive record, written as a columnar table."""
    return written(M.move_rows(played(spark, folder), ["page_id", "seq"]), run_dir(spark, "game_moves"))


def thinking_time_by_move(spark: SparkSession, folder: str) -> DataFrame:
    """Average thinking time and time left at each move number, by tempo."""
    return M.thinking_times(played(spark, folder))


def opening_explorer(spark: SparkSession, folder: str) -> DataFrame:
    """White's results for every line of play that at least ten well-formed games followed."""
    games = played(spark, folder).where("reason IS NULL").withColumn("game_count", F.lit(1).cast("long"))
    return M.explore_lines(games, run_dir(spark, "opening_explorer"))


def move_novelties(spark: SparkSession, folder: str) -> DataFrame:
    """Where each game left the earlier ones, and how many later games followed it."""
    games = G.one_per_game(played(spark, folder)).where((F.size("moves") > 0) & F.col("started_at").isNotNull())
    return M.novelties(games, run_dir(spark, "move_novelties"))


def missing_openings(spark: SparkSession, folder: str) -> DataFrame:
    """Name the opening of every record that lacks one by its moves."""
    return M.name_openings(played(spark, folder), run_dir(spark, "missing_openings"))
