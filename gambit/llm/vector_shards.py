"""Vectors packed into shards that tasks load whole, and queries streamed past each shard.

Shards grow more slowly than the table: ``n`` vectors lie in about ``n**0.6 / 75``
shards of ``75 * n**0.4`` rows (3,000 of 10,000, 300,000 of a billion). That
bounds the memory of a task and still keeps the searches per query few.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Queries that are searched together in a shard.
QUERY_ROWS = 512


def usable(rows: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """The rows that fit ``condition`` and whose ``vector`` is finite and of the most common length; and their number.

    Vectors that are null or hold a null, an infinity or NaN are left out.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    fit = rows.where(F.col("vector").isNotNull() & finite & condition)
    common = fit.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length, count = common or (0, 0)
    return fit.where(F.size("vector") == length), count


def shard_count(rows: int) -> int:
    return max(1, round(rows**0.6 / 75))


def matrix(column: pa.Array, kind: type) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    return flat.reshape(len(column), -1)


def search_shards(shards: DataFrame, queries: DataFrame, load: Callable, search: Callable, schema: str) -> DataFrame:
    """Run ``search(load(payload), queries)`` for every shard and all queries, which come in blocks.

    ``shards`` is a stored table of ``(shard, payload)``.
    ``search`` gets a batch of query rows and returns a batch in ``schema``. A task
    reads a shard and then streams the queries past it, so it never holds all.
    """
    columns = queries.columns
    numbers = [row.shard for row in shards.select("shard").collect()]
    everywhere = queries.withColumn("shard", F.explode(F.lit(numbers).cast("array<int>")))
    rows = shards.select("shard", "payload").unionByName(everywhere, allowMissingColumns=True)
    ordered = rows.repartition(max(1, len(numbers)), "shard").sortWithinPartitions("shard", F.col("payload").isNull())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = None
        for batch in batches:
            start = 0
            while start < len(batch):
                if batch["payload"][start].is_valid:
                    loaded = load(batch["payload"][start].as_py())
                    start += 1
                    continue
                left = batch["payload"].slice(start).is_valid().to_numpy(zero_copy_only=False)
                end = min(start + (int(left.argmax()) if left.any() else len(left)), start + QUERY_ROWS)
                yield search(loaded, batch.slice(start, end - start).select(columns))
                start = end

    return ordered.mapInArrow(run, schema)
