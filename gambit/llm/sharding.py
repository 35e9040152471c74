"""Shards of equal row counts from a consistent-hash ring with bounded loads.

The ring is cut into equal cells. Every shard owns many virtual nodes on it,
and a row belongs to the next node clockwise from the hash of its key. A shard
takes rows up to its capacity only; the rest continue clockwise to the next
shard with room, so the balance is exact and most rows stay where the plain
ring puts them.

Only the row count of each cell (a number of rows fixed by ``CELLS``) decides
how many rows of a cell go to which shard. That plan is made from those counts
alone and joined back to the rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 16_384
NODES_PER_SHARD = 64


def ring(shards: int, cells: int = CELLS, nodes: int = NODES_PER_SHARD) -> list[int]:
    """The shard that owns each cell: that of the next virtual node clockwise."""
    at: dict[int, int] = {}
    for shard in range(shards):
        for node in range(nodes):
            digest = hashlib.sha256(f"{shard}/{node}".encode()).digest()
            at.setdefault(int.from_bytes(digest[:8], "big") % cells, shard)
    owners, owner = [0] * cells, at[min(at)]
    for cell in reversed(range(cells)):
        owner = at.get(cell, owner)
        owners[cell] = owner
    return owners


def plan(counts: dict[int, int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Runs ``(cell, first, end, shard, slot)`` of each cell's ordered rows.

    Capacities differ by one at most and add up to the rows, so every shard
    ends full. First each shard keeps the rows of its own cells up to its
    capacity, then the overflow walks on clockwise.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, runs, overflow = [0] * shards, [], []

    def place(cell: int, first: int, end: int, shard: int) -> int:
        taken = min(end - first, room[shard] - used[shard])
        if taken:
            runs.append((cell, first, first + taken, shard, used[shard]))
            used[shard] += taken
        return first + taken

    for cell, count in sorted(counts.items()):
        first = place(cell, 0, count, owners[cell])
        if first < count:
            overflow.append((cell, first, count))
    for cell, first, end in overflow:
        at = cell
        while first < end:
            at = (at + 1) % len(owners)
            first = place(cell, first, end, owners[at])
    return runs


def assign_shards(rows: DataFrame, key: str, shards: int, *order: str) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, a gapless position within the shard.

    Rows of a cell are ordered by the hash of their key, the key, and then the
    columns in ``order``; null keys hash like any other value and repeated rows
    are placed one by one. An empty table gives an empty result. Columns named
    ``shard``, ``slot`` or ``ring_*`` are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    point = F.xxhash64(F.col(key).cast("string"), *order)
    hashed = rows.withColumn("ring_point", point).withColumn("ring_cell", F.pmod("ring_point", F.lit(CELLS)).cast("int"))
    counts = {r[0]: r[1] for r in hashed.groupBy("ring_cell").count().collect()}
    runs = spark.createDataFrame(
        plan(counts, ring(shards), shards), "run_cell int, run_first long, run_end long, shard int, run_slot long"
    )
    ranked = hashed.withColumn(
        "ring_rank", F.row_number().over(Window.partitionBy("ring_cell").orderBy("ring_point", key, *order)) - 1
    )
    here = (F.col("ring_cell") == F.col("run_cell")) & F.col("ring_rank").between(F.col("run_first"), F.col("run_end") - 1)
    return (
        ranked.join(runs, here)
        .withColumn("slot", F.col("run_slot") + F.col("ring_rank") - F.col("run_first"))
        .select(*rows.columns, "shard", "slot")
    )
