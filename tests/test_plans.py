"""Physical plans: one exchange per aggregation, partial aggregation, pruning, no Python."""

from __future__ import annotations

import re

from gambit.operators import games as G
from gambit.plans import analytics_jobs as AJ
from gambit.plans import archive_jobs as A
from gambit.plans import stat_file_jobs as SJ
from gambit.plans.workspace import table
from gambit.sources.archive import split_records

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_opening_stats_is_one_scan_one_exchange_with_partial_aggregation(spark, sf001):
    stats = A.opening_stats(spark, sf001)
    p = plan(stats)
    assert not any(n in p for n in PYTHON_NODES)
    hash_exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)", p)
    keyed = [e for e in hash_exchanges if "opening" in e and "rating_diff_class" in e]
    assert len(keyed) == 1
    assert "partial_sum" in p
    assert p.count("FileScan parquet") == 1


def test_scan_reads_only_the_needed_columns(spark, sf001):
    p = plan(G.games_table(A.records(spark, sf001)))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", p).group(1)
    assert "received_at" not in schema and "text" in schema


def test_outcome_summary_scans_once(spark, sf001):
    p = plan(A.archive_outcome_summary(spark, sf001))
    assert p.count("FileScan parquet") == 1
    assert "count_if" in p or "count(" in p


def test_consolidation_is_one_exchange(spark, sf001):
    p = plan(SJ.consolidated(spark, sf001))
    hash_exchanges = re.findall(r"Exchange hashpartitioning", p)
    assert len(hash_exchanges) == 1 and "partial_sum" in p
    assert not any(n in p for n in PYTHON_NODES)


def test_catalog_join_is_a_broadcast(spark, sf001):
    p = plan(AJ.late_pages(spark, sf001))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_rollup_expands_groups_not_games(spark, sf001):
    p = plan(AJ.opening_stats_rollup(spark, sf001))
    # The 32-way Expand sits above the first (five-key) aggregation.
    expand_at = p.index("Expand")
    first_partial = p.rindex("partial_sum")
    assert expand_at < first_partial


def test_classification_has_no_python(spark, sf001):
    rows = G.game_rows(split_records(table(spark, sf001, "pgn_pages")))
    assert not any(n in plan(rows) for n in PYTHON_NODES)


def test_tag_lookups_run_once_before_the_well_formed_filter(spark, sf001):
    p = plan(G.games_table(A.records(spark, sf001)))
    filters = [ln for ln in p.splitlines() if "Filter " in ln]
    assert any("isnull(reason" in ln for ln in filters)
    assert not any("regexp" in ln or "Opening" in ln for ln in filters)
