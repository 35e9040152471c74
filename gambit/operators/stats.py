"""Opening statistics: summing games or earlier statistics by the five keys.

A game is a statistics row with a count of one, so one summing function serves
the statistics of an archive, the consolidation of earlier runs and every
coarser grouping: only the keys change. Sums are additive, so Spark combines
them map-side (partial ``HashAggregate``) before the single hash exchange;
even a key holding a third of all games reaches the reducers as one partial
row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit import schema


def sum_measures(measures: Sequence[str] = tuple(schema.MEASURES)) -> list[Column]:
    return [F.sum(m).alias(m) for m in measures]


def with_averages(stats: DataFrame) -> DataFrame:
    """Derived averages: score and both rating sums over the game count.

    NULL when the game count is 0, so an all-zero row never divides by zero.
    """
    n = F.col("game_count")
    return stats.withColumns(
        {
            "average_score": F.try_divide(F.col("score"), n),
            "average_white_elo": F.try_divide(F.col("sum_white_elo"), n),
            "average_black_elo": F.try_divide(F.col("sum_black_elo"), n),
        }
    )


def summed_stats(rows: DataFrame, keys: Sequence[str] = tuple(schema.KEYS)) -> DataFrame:
    """Sum the seven measures per key and recompute the averages.

    Works on games (count 1 each) and on statistics rows alike; the averages
    are weighted by games, never means of stored means.
    """
    agg = rows.groupBy(*keys).agg(*sum_measures())
    return with_averages(agg).select(*keys, *schema.STATS_COLUMNS[len(schema.KEYS):])


def opening_stats(games: DataFrame, more_than: int | None = None) -> DataFrame:
    """Statistics per (opening, eco, tempo, avg_elo_class, rating_diff_class).

    ``more_than`` keeps only groups with more games than that (the report
    threshold); None keeps all groups.
    """
    stats = summed_stats(games)
    if more_than is not None:
        stats = stats.where(F.col("game_count") > more_than)
    return stats


def consolidate(*stats: DataFrame) -> DataFrame:
    """Merge statistics tables by summing measures; averages are recomputed."""
    rows = stats[0].select(*schema.KEYS, *schema.MEASURES)
    for other in stats[1:]:
        rows = rows.unionByName(other.select(*schema.KEYS, *schema.MEASURES))
    return summed_stats(rows)


def outcome_counts(record: Column) -> list[Column]:
    """Record count and three independent substring tests on the raw text.

    A record may count in none or several outcomes, so the three need not
    add up to the record count.
    """
    return [
        F.count(F.lit(1)).alias("games"),
        F.count_if(record.contains("1-0")).alias("white_wins"),
        F.count_if(record.contains("0-1")).alias("black_wins"),
        F.count_if(record.contains("1/2-1/2")).alias("draws"),
    ]


def outcome_summary(records: DataFrame, record: str = "record", by: Sequence[str] = ()) -> DataFrame:
    """Outcome counts of records in one pass, optionally per group."""
    if by:
        return records.groupBy(*by).agg(*outcome_counts(F.col(record)))
    return records.agg(*outcome_counts(F.col(record)))


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double"), den)
