"""Statistics files: decoding, quarantine, consolidation, copies and the file format."""

from __future__ import annotations

import glob
import os

from gambit import schema
from gambit.operators import games as G
from gambit.operators import stats as S
from gambit.sinks import files
from gambit.sources import stat_files as SF
from gambit.sources.archive import split_records
from tests import fixtures as X

HEADER = schema.STATS_FILE_HEADER
# Made-up statistics lines; the junk averages are never read.
JAN = [HEADER, "Ruy Lopez|C60|Blitz|1400-1599|White=Black|1.0|1.0|1.0|0.0|1.0|0.0|1500.0|1480.0|1500.0|1480.0"]
FEB = [
    "Ruy Lopez|C60|Blitz|1400-1599|White=Black|junk|0.5|3.0|1.0|0.0|2.0|junk|junk|4380.0|4440.0",
    "Owen Defense|B00|Bullet|1400-1599|White=Black|0.5|5000.0|10000.0|400.0|4800.0|4800.0|1500.0|1510.0|1.5E7|1.51E7",
    "",
    "0123456789",
    HEADER,
]


def test_consolidation_weights_averages_by_games(spark):
    lines = X.stat_lines(spark, {"stats/run-1/2017-01OpeningsFile": JAN, "stats/run-1/2017-02OpeningsFile": FEB})
    got = {r["opening"]: r for r in S.consolidate(SF.parse_lines(lines)).collect()}
    assert set(got) == {"Ruy Lopez", "Owen Defense"}
    ruy = got["Ruy Lopez"]
    assert (ruy["score"], ruy["game_count"], ruy["draw_count"], ruy["white_win_count"], ruy["black_win_count"]) == (1.5, 4, 1, 1, 2)
    assert ruy["average_score"] == 0.375 and ruy["average_white_elo"] == 1470.0 and ruy["average_black_elo"] == 1480.0
    owen = got["Owen Defense"]
    assert owen["sum_white_elo"] == 1.5e7 and owen["game_count"] == 10000
    assert SF.quarantine_lines(lines).count() == 0


def test_quarantine_reasons_and_zero_rows(spark):
    lines = X.stat_lines(
        spark,
        {
            "stats/run-2/2017-03OpeningsFile": [
                "Owen | Defense|B00|Bullet|?|?|0.5|0.5|1.0|0.0|1.0|0.0|NaN|NaN|0.0|0.0",
                "Owen Defense|B00|Bullet|?|?|0.5|1.0|0.0|1.0|0.0|",
                "Owen Defense|B00|Bullet|?|?|0.5|one|0.0|1.0|0.0|0.0|NaN|NaN|0.0|0.0",
                "|B00|Bullet|?|?|NaN|0.0|0.0|0.0|0.0|0.0|NaN|NaN|0.0|0.0\r",
            ]
        },
    )
    bad = {r["line_no"]: (r["reason"], r["fields"]) for r in SF.quarantine_lines(lines).collect()}
    assert bad == {1: ("field_count", 16), 2: ("field_count", 11), 3: ("bad_number", 15)}
    stats = S.consolidate(SF.parse_lines(lines)).collect()
    assert len(stats) == 1 and stats[0]["opening"] == "" and stats[0]["average_score"] is None


def test_copies_are_found_exactly(spark):
    body = ["a" * 20, "b" * 20]
    lines = X.stat_lines(
        spark,
        {"stats/run-3/2017-04OpeningsFile": body, "stats/run-3/2017-04OpeningsFile copy": body, "stats/run-4/x": body[::-1]},
    )
    got = {r["file_path"]: (r["group_path"], r["copies"], r["lines"]) for r in SF.copied_files(lines).collect()}
    assert got == {
        "stats/run-3/2017-04OpeningsFile": ("stats/run-3/2017-04OpeningsFile", 2, 2),
        "stats/run-3/2017-04OpeningsFile copy": ("stats/run-3/2017-04OpeningsFile", 2, 2),
    }
    kept = SF.distinct_file_lines(lines).select("file_path").distinct().count()
    assert kept == 2


def test_invariant_violations(spark):
    lines = X.stat_lines(
        spark,
        {"f": ["A|B|Blitz|?|?|0|2.0|3.0|1.0|1.0|0.0|0|0|0.0|0.0", "A|B|Blitz|?|?|0|-1.0|1.0|0.0|1.0|0.0|0|0|0.0|0.0"]},
    )
    got = {r["line_no"]: r["violations"] for r in SF.invariant_violations(SF.parse_lines(lines)).collect()}
    assert got == {1: "count_sum,score_sum", 2: "score_sum,negative"}


def test_file_round_trip_keeps_keys_with_pipes_quotes_and_empties(spark, scratch_dir):
    games = spark.createDataFrame(
        [
            ('Odd | Name "quoted"', "A00", "Blitz", "?", "?", 1.0, 1, 0, 1, 0, 1500.0, 1400.0),
            ("", "A00", "Blitz", "?", "?", 0.5, 1, 1, 0, 0, 0.0, 0.0),
            ("?", "?", "?", "?", "?", 0.0, 1, 0, 0, 1, 1.5e7, 0.0),
        ],
        ", ".join(f"{c} {'string' if c in schema.KEYS else 'double' if c in ('score', 'sum_white_elo', 'sum_black_elo') else 'long'}" for c in [*schema.KEYS, *schema.MEASURES]),
    )
    stats = S.opening_stats(games)
    path = os.path.join(scratch_dir, "stats")
    files.write_stats_file(stats, path)
    [part] = glob.glob(os.path.join(path, "part-*"))
    text = open(part, encoding="utf-8").read().split("\n")
    assert text[0] == HEADER
    assert '"Odd | Name ""quoted"""|A00|Blitz|?|?|1.0|1.0|1.0|0.0|1.0|0.0|1500.0|1400.0|1500.0|1400.0' in text
    assert "?|?|?|?|?|0.0|0.0|1.0|0.0|0.0|1.0|1.5E7|0.0|1.5E7|0.0" in text
    back = SF.parse_lines(SF.read_stat_files(spark, path), quoted=True)
    want = sorted(tuple(r) for r in stats.select(*schema.KEYS, *schema.MEASURES).collect())
    assert sorted(tuple(r) for r in back.select(*schema.KEYS, *schema.MEASURES).collect()) == want


def test_file_lines_ascend_by_count(spark):
    stats = S.opening_stats(G.games_table(split_records(X.pages(spark, [X.page_text()]))))
    lines = files.stats_file_lines(stats).orderBy("line_no").collect()
    assert lines[0]["line"] == HEADER and [r["line_no"] for r in lines] == list(range(1, len(lines) + 1))
    counts = [float(r["line"].split("|")[7]) for r in lines[1:]]
    assert counts == sorted(counts) and counts[-1] == 3.0


def test_consolidating_the_output_again_changes_nothing(spark):
    lines = X.stat_lines(spark, {"a": JAN, "b": FEB})
    once = S.consolidate(SF.parse_lines(lines))
    twice = S.consolidate(once)
    cols = schema.STATS_COLUMNS
    assert sorted(tuple(r) for r in once.select(*cols).collect()) == sorted(tuple(r) for r in twice.select(*cols).collect())


def test_summing_statistics_of_any_split_equals_the_whole(spark):
    texts = [X.page_text(X.GAMES[:5]), X.page_text(X.GAMES[5:])]
    whole = S.opening_stats(G.games_table(split_records(X.pages(spark, texts))))
    parts = [S.opening_stats(G.games_table(split_records(X.pages(spark, [t])))) for t in texts]
    merged = S.consolidate(*parts)
    cols = schema.STATS_COLUMNS
    assert sorted(map(tuple, whole.select(*cols).collect()), key=str) == sorted(
        map(tuple, merged.select(*cols).collect()), key=str
    )
