"""Competition ranks and sorted positions without a global single-task sort.

``rank_by`` gives 1 + the number of rows (within a partition) with a strictly
better value, so ties share a rank. Instead of a window over all rows, which
Spark runs in one task when there is no partition key, it ranks the
histogram of distinct values (a running sum over (partition, value, count))
and joins the ranks back on the value. The histogram is never larger than the
input and usually far smaller, and the join is a regular shuffle join that
Spark may broadcast when adaptive execution measures the histogram as small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_by(
    df: DataFrame,
    value: str,
    name: str = "rank",
    by: Sequence[str] = (),
    descending: bool = False,
    dtype: str = "int",
) -> DataFrame:
    """Add ``name`` = 1 + rows of the same ``by`` group with a strictly better value.

    Better means lower, or higher when ``descending``. Rows with a NULL value
    get a NULL rank.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    keys = [*by, value]
    ranks = hist.select(
        *[F.col(k).alias("_k" + str(i)) for i, k in enumerate(keys)],
        (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast(dtype).alias(name),
    )
    cond = [df[k].eqNullSafe(ranks["_k" + str(i)]) for i, k in enumerate(keys)]
    return df.join(ranks, on=cond, how="left").drop(*["_k" + str(i) for i in range(len(keys))])


def position_by(
    df: DataFrame, order: Sequence[str], name: str = "position", by_value: str | None = None, buckets: int = 64
) -> DataFrame:
    """Distinct 1-based positions ascending by ``by_value``; equal values in a free order.

    Rows sharing a value are spread over ``buckets`` hash buckets of the other
    ``order`` columns, so a value held by most rows (say, groups of one game)
    is numbered by many tasks. Offsets come from the small histogram of
    (value, bucket); rows are then numbered within their bucket by the
    remaining order columns.
    """
    by_value = by_value or order[0]
    rest = [c for c in order if c != by_value] or [by_value]
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(*rest), F.lit(buckets)))
    hist = bucketed.groupBy(by_value, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(by_value, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = hist.select(
        F.col(by_value).alias("_v"), F.col("_bucket").alias("_b"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    joined = bucketed.join(
        offsets, on=[bucketed[by_value].eqNullSafe(offsets["_v"]), bucketed["_bucket"] == offsets["_b"]], how="left"
    )
    w = Window.partitionBy(by_value, "_bucket").orderBy(*rest)
    return joined.withColumn(name, F.col("_offset") + F.row_number().over(w)).drop("_offset", "_bucket", "_v", "_b")
