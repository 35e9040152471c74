"""Merkle manifest of a dataset: one root digest, and a proof for every row.

The rows of a source, in ascending id order, are the leaves of its tree: every
three consecutive nodes become the digest of their concatenation until one is
left, the subroot. The subroots, ordered by source, form the last tree in the
same way; its top is the root of the dataset.

``write_manifest`` stores nodes as rows linked to their parents. A link spans up
to six levels and holds the siblings met on the way, so a tree over billions
of rows is a few links high. ``check_rows`` is a recursive query over these
rows: from every leaf it ascends link by link, appends the siblings to the proof
and folds the digest of the row as it is found now. A row is intact if it ends
at the root.

Digests are lowercase hexadecimal SHA-256; a parent hashes its children's
digests as text. Rows that repeat an id are ordered by their digest, rows
without an id come first, and so do rows without a source. An empty table has an
empty manifest, and checking it gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gambit.plans.workspace import written

FAN_OUT, LINK_LEVELS = 3, 6
PAGE = FAN_OUT**LINK_LEVELS
POWERS = [FAN_OUT**k for k in range(40)]

#: How a row's links are folded into a digest, and their siblings appended to a proof.
FOLD = "aggregate({steps}, {start}, (h, s) -> sha2(concat(lower(hex(s.before)), h, lower(hex(s.after))), 256))"
APPEND = "aggregate({steps}, {start}, (p, s) -> concat(p, s.before, s.after))"

CLIMB_SQL = f"""
WITH RECURSIVE climb AS (
    SELECT
        doc_id,
        digest AS leaf,
        CAST(NULL AS STRING) AS subroot,
        {FOLD.format(steps="steps", start="presented")} AS folded_root,
        {APPEND.format(steps="steps", start="X''")} AS proof,
        parent AS node
    FROM {{leaves}}
    UNION ALL
    SELECT
        c.doc_id,
        c.leaf,
        coalesce(c.subroot, n.subroot),
        {FOLD.format(steps="n.steps", start="c.folded_root")},
        {APPEND.format(steps="n.steps", start="c.proof")},
        n.parent
    FROM climb c JOIN {{nodes}} n ON n.node = c.node
)
SELECT doc_id, leaf, subroot, :root AS root, proof, folded_root, folded_root = :root AS verified
FROM climb WHERE node = :top
"""


CHECKED = "doc_id long, leaf string, subroot string, root string, proof binary, folded_root string, verified boolean"


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as ``<bytes>:<text>``, a null as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _placed(rows: DataFrame, tree: str, order: list[str], path: str) -> DataFrame:
    """``rows`` with ``tree_no`` (ascending with ``tree``), ``position`` within the tree and its ``levels``.

    Rows are sorted over all partitions. A tree that spans many is numbered from
    the counts per partition, so no task holds a whole tree.
    """
    row = F.monotonically_increasing_id()
    tied = rows.withColumn("tie", row)  # equal rows may stand in any order, and in different partitions
    ordered = tied.repartitionByRange(tree, *order, "tie").sortWithinPartitions(tree, *order, "tie").drop("tie")
    ordered = written(ordered.withColumn("at", row), path).withColumn("part", F.shiftright("at", 33))
    parts = ordered.groupBy(tree, "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    of_tree = Window.partitionBy(tree)
    before = F.sum("n").over(of_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    spans = parts.select(
        F.col(tree).alias("span_tree"),
        F.col("part").alias("span_part"),
        (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
        F.min("first").over(of_tree).alias("tree_no"),
        F.size(F.filter(F.lit(POWERS), lambda p: p < F.sum("n").over(of_tree))).alias("levels"),
    )
    here = (F.col("part") == F.col("span_part")) & F.col(tree).eqNullSafe(F.col("span_tree"))
    return ordered.join(spans, here).withColumn("position", F.col("at") + F.col("shift")).drop("at", "part", "span_tree", "span_part", "shift")


def _linked(nodes: DataFrame, link: int, path: str) -> DataFrame:
    """Write ``nodes`` with their ``parent`` and the siblings up to it (``steps``); return the parents.

    ``nodes`` have ``tree_no, position, levels, digest`` and columns of their own.
    """
    own = [c for c in nodes.columns if c not in ("tree_no", "position", "levels")]
    member = F.struct((F.col("position") % PAGE).alias("place"), *own)
    pages = nodes.groupBy("tree_no", F.expr(f"position div {PAGE}").alias("page"), "levels").agg(F.array_sort(F.collect_list(member)).alias("members"))
    pages = pages.select(
        "*",
        F.least("levels", F.lit(LINK_LEVELS)).alias("height"),
        F.concat_ws(":", F.lit(link), "tree_no", "page").alias("parent"),
        F.transform("members", lambda m: m["digest"]).alias("level_0"),
    )
    for k in range(LINK_LEVELS):
        below = F.col(f"level_{k}")
        runs = F.sequence(F.lit(0), F.ceil(F.size(below) / FAN_OUT).cast("int") - 1)
        above = F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(below, i * FAN_OUT + 1, FAN_OUT), ""), 256))
        pages = pages.withColumn(f"level_{k + 1}", F.when(F.col("height") > k, above).otherwise(below))

    def siblings(member: Column, k: int) -> Column:
        at = F.floor(member["place"] / FAN_OUT**k).cast("int")
        rest = at % FAN_OUT
        before = F.slice(F.col(f"level_{k}"), at - rest + 1, rest)
        after = F.slice(F.col(f"level_{k}"), at + 2, FAN_OUT - 1 - rest)
        return F.struct(F.unhex(F.array_join(before, "")).alias("before"), F.unhex(F.array_join(after, "")).alias("after"))

    def linked(member: Column) -> Column:
        steps = F.slice(F.array(*[siblings(member, k) for k in range(LINK_LEVELS)]), 1, F.col("height"))
        above = F.when(member["place"] == 0, F.col(f"level_{LINK_LEVELS}")[0])
        return F.struct(*[member[c].alias(c) for c in own], steps.alias("steps"), above.alias("above"))

    rest = (F.col("levels") - F.col("height")).alias("levels")
    rows = written(pages.select("tree_no", F.col("page").alias("position"), rest, "parent", F.inline(F.transform("members", linked))), path)
    parents = rows.where("above IS NOT NULL")  # stored with the first node below each
    return parents.select("tree_no", "position", "levels", F.col("above").alias("digest"), F.col("parent").alias("node"), F.lit(None).cast("string").alias("subroot"))


def _grown(nodes: DataFrame, link: int, path: str) -> tuple[DataFrame, int]:
    """Link ``nodes`` upwards until every tree has one node left; return these and the next link number."""
    highest = nodes.agg(F.max("levels")).first()[0]
    for _ in range(max(1, -(-highest // LINK_LEVELS))):
        nodes = _linked(nodes, link, f"{path}/{'nodes/' if link else ''}link={link}")
        link += 1
    return nodes, link


def write_manifest(rows: DataFrame, path: str) -> None:
    """Write the manifest of ``rows``: ``source``, ``doc_id``, ``leaf`` and ``presented``.

    ``leaf`` is the digest of a row, ``presented`` that of the copy to be checked
    against it. Other columns are left out.
    """
    leaves = _placed(rows.select("source", "doc_id", F.col("leaf").alias("digest"), "presented"), "source", ["doc_id", "digest"], f"{path}/leaves")
    if leaves.isEmpty():
        leaves.select("digest", F.lit("").alias("node")).write.parquet(f"{path}/root")
        return
    subroots, link = _grown(leaves.drop("source"), 0, path)
    sources = subroots.select(F.lit(0).alias("dataset"), F.col("tree_no").alias("source_no"), "digest", "node", F.col("digest").alias("subroot"))
    top = _placed(sources, "dataset", ["source_no"], f"{path}/subroots").drop("dataset", "source_no")
    _grown(top, link, path)[0].write.parquet(f"{path}/root")


def check_rows(spark: SparkSession, path: str, out: str) -> DataFrame:
    """``(doc_id, leaf, subroot, root, proof, folded_root, verified)`` of every row of the manifest at ``path``.

    ``proof`` holds the siblings' digests as bytes, from the leaf to the root.
    The result is written to ``out``.
    """
    root = spark.read.schema("digest string, node string").parquet(f"{path}/root").first()
    if root is None:
        return spark.createDataFrame([], CHECKED)
    leaves, nodes = (spark.read.parquet(f"{path}/{part}") for part in ("link=0", "nodes"))
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # the climb has a row for each leaf and link
    try:
        return written(spark.sql(CLIMB_SQL, {"root": root.digest, "top": root.node}, leaves=leaves, nodes=nodes), out)
    finally:
        spark.conf.set(limit, before)
