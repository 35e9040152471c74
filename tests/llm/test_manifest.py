"""The dataset manifest against a plain Python version, on rows made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from gambit.llm import manifest

ROWS = "source string, doc_id long, text string, part int, levels string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels_over(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        levels.append(nodes)
    return levels


def siblings(levels: list[list[str]], at: int) -> list[str]:
    found = []
    for nodes in levels[:-1]:
        first = at - at % 3
        found += [node for i, node in enumerate(nodes[first : first + 3], first) if i != at]
        at //= 3
    return found


def checked(spark, rows, folder):
    """Texts are checked against themselves in lower case."""
    docs = spark.createDataFrame(rows, ROWS)
    leaves = docs.select("*", manifest.row_digest(F.col("doc_id"), F.col("text")).alias("leaf"), manifest.row_digest(F.col("doc_id"), F.lower("text")).alias("presented"))
    manifest.write_manifest(leaves, folder)
    return manifest.check_rows(spark, folder, f"{folder}/checked")


def test_proofs_and_roots_equal_a_plain_version(spark, scratch_dir):
    sizes = {None: 4, "a": 1, "b": 243, "c": 730, "é": 2, "": 27, "Z": 9}  # around whole powers of three
    rows = [(source, i, f"text {i}" if i % 3 else "Changed", 1, "x") for source, n in sizes.items() for i in range(n)]
    rows += [("a", None, None, None, None), ("a", None, "", None, None), ("a", 0, "text", 1, "x"), ("a", 0, "text", 1, "x"), ("a", 7, "Ä" * 300_000, 1, "x")]
    trees = defaultdict(list)
    for source, i, text, *_ in rows:
        fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)]
        trees[source].append((i is not None, i or 0, digest("".join(fields)), text == (text and text.lower())))
    sources = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    levels = {s: levels_over([leaf for *_, leaf, _ in sorted(trees[s])]) for s in sources}
    top = levels_over([levels[s][-1][0] for s in sources])
    want = sorted(
        (leaf, levels[s][-1][0], top[-1][0], "".join(siblings(levels[s], at) + siblings(top, i)), same)
        for i, s in enumerate(sources)
        for at, (*_, leaf, same) in enumerate(sorted(trees[s]))
    )
    got = checked(spark, rows, scratch_dir).collect()
    assert sorted((r.leaf, r.subroot, r.root, bytes(r.proof).hex(), r.verified) for r in got) == want
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_a_single_row_is_its_own_root_and_no_rows_have_none(spark, scratch_dir):
    [only] = checked(spark, [(None, 5, "text", 1, "x")], f"{scratch_dir}/one").collect()
    assert only.leaf == only.subroot == only.root == only.folded_root and bytes(only.proof) == b"" and only.verified
    assert checked(spark, [], f"{scratch_dir}/none").count() == 0
