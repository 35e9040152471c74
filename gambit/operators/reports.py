"""Ranked opening reports, overall and in tempo sections.

A report row is ``<opening> : <score to three decimals> from <n> games``. The
score is rounded half up (``%.3f`` formats the shortest decimal form of the
double half up: 0.5625 prints 0.563), rows are ranked by the unrounded score
and only groups of more than 100 games are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit import schema
from gambit.operators.ranking import rank_by
from gambit.operators.stats import ratio


def report_line(opening: Column, average: Column, games: Column) -> Column:
    return F.format_string("%s : %.3f from %d games", opening, average, games)


def performance(rows: DataFrame, by: Sequence[str], more_than: int = schema.REPORT_MIN_GAMES) -> DataFrame:
    """Per ``by`` group: summed games and score, average, report line.

    ``rows`` are games or statistics rows (anything with ``score`` and
    ``game_count``); ``by`` ends with ``opening``.
    """
    agg = (
        rows.groupBy(*by)
        .agg(F.sum("score").alias("_s"), F.sum("game_count").alias("game_count"))
        .where(F.col("game_count") > more_than)
    )
    return agg.select(
        *by,
        ratio("_s", "game_count").alias("average_score"),
        "game_count",
    ).withColumn("line", report_line(F.col("opening"), F.col("average_score"), F.col("game_count")))


def opening_report(rows: DataFrame, more_than: int = schema.REPORT_MIN_GAMES) -> DataFrame:
    """One row per opening with more than ``more_than`` games, all tempos.

    rank = 1 + openings with a strictly lower average score.
    """
    perf = performance(rows, ["opening"], more_than)
    return rank_by(perf, "average_score").select("opening", "line", "average_score", "game_count", "rank")


def tempo_headings(spark: SparkSession) -> DataFrame:
    """One heading row per named tempo (rank 0), present even for empty sections."""
    return spark.createDataFrame(
        [(t, None, h, None, None, 0) for t, h in schema.TEMPO_HEADINGS.items()],
        "tempo string, opening string, line string, average_score double, game_count bigint, rank int",
    )


def tempo_report(rows: DataFrame, more_than: int = schema.REPORT_MIN_GAMES) -> DataFrame:
    """Per named tempo: a heading row, then openings ranked within the tempo.

    Rows of tempo ``?`` (or any unnamed speed) are left out.
    """
    named = rows.where(F.col("tempo").isin(schema.TEMPOS))
    perf = performance(named, ["tempo", "opening"], more_than)
    ranked = rank_by(perf, "average_score", by=["tempo"]).select(
        "tempo", "opening", "line", "average_score", "game_count", "rank"
    )
    return tempo_headings(rows.sparkSession).unionByName(ranked)


def tempo_order(tempo: Column) -> Column:
    """Section position of a tempo: UltraBullet, Bullet, Blitz, Classical."""
    return F.array_position(F.array(*[F.lit(t) for t in schema.TEMPOS]), tempo)
