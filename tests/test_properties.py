"""Property tests: the tag lookup and the file round trip on random made-up text."""

from __future__ import annotations

import glob
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gambit import schema
from gambit.functions import pgn
from gambit.operators import stats as S
from gambit.sinks import files
from gambit.sources import stat_files as SF

PIECES = ["Opening", "ECO", '"', "\n", "\r\n", "[", "]", " ", "a", "Sicilian", "?", "é", "1-0"]
text = st.lists(st.sampled_from(PIECES), max_size=25).map("".join)


def lookup(record: str, name: str):
    """The rule in plain Python: first occurrence, skip to a quote, take up to the next."""
    i = record.find(name)
    if i < 0:
        return None
    q1 = record.find('"', i)
    if q1 < 0:
        return None
    q2 = record.find('"', q1 + 1)
    if q2 < 0:
        return None
    value = record[q1 + 1 : q2]
    return "?" if "\n" in value else value


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(text, min_size=1, max_size=40))
def test_tag_lookup_matches_the_rule(spark, records):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "i int, record string")
    got = {
        r["i"]: (r["o"], r["e"])
        for r in df.select("i", pgn.tag_value(F.col("record"), "Opening").alias("o"), pgn.tag_value(F.col("record"), "ECO").alias("e")).collect()
    }
    for i, r in enumerate(records):
        assert got[i] == (lookup(r, "Opening"), lookup(r, "ECO")), repr(r)


key = st.lists(st.sampled_from(["|", '"', "a", "B", " ", "?", "é", "x|y"]), max_size=6).map("".join)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(key, key, st.integers(1, 50), st.integers(0, 50)), min_size=1, max_size=20))
def test_file_round_trip_keeps_any_keys(spark, groups):
    rows = [(o, e, "Blitz", "?", "?", float(w), n + w, 0, w, n, 1500.0 * (n + w), 1400.0) for o, e, w, n in groups]
    ddl = ", ".join(
        f"{c} {'string' if c in schema.KEYS else 'double' if c in ('score', 'sum_white_elo', 'sum_black_elo') else 'long'}"
        for c in [*schema.KEYS, *schema.MEASURES]
    )
    stats = S.opening_stats(spark.createDataFrame(rows, ddl))
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "stats")
    files.write_stats_file(stats, path)
    assert len(glob.glob(os.path.join(path, "part-*"))) == 1
    lines = SF.read_stat_files(spark, path)
    assert SF.quarantine_lines(lines, quoted=True).count() == 0
    back = SF.parse_lines(lines, quoted=True)
    cols = [*schema.KEYS, *schema.MEASURES]
    assert sorted(map(tuple, back.select(*cols).collect())) == sorted(map(tuple, stats.select(*cols).collect()))
