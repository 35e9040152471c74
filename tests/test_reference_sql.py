"""Archive and statistics-file jobs against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from gambit.plans import archive_jobs as A
from gambit.plans import archive_sql as AS
from gambit.plans import stat_file_jobs as SJ
from gambit.plans import stat_file_sql as SS
from tests.compare import assert_same

CASES = [
    (A.pgn_records, AS.RECORDS_SQL),
    (A.tag_values, AS.TAG_VALUES_SQL),
    (A.tempo_class, AS.TEMPO_CLASS_SQL),
    (A.game_outcome, AS.GAME_OUTCOME_SQL),
    (A.games_table, AS.GAMES_SQL),
    (A.malformed_records, AS.MALFORMED_RECORDS_SQL),
    (A.archive_opening_stats, AS.OPENING_STATS_SQL),
    (A.archive_outcome_summary, AS.OUTCOME_SUMMARY_SQL),
    (A.opening_performance_report, AS.OPENING_PERFORMANCE_REPORT_SQL),
    (SJ.stat_line_parse, SS.STAT_LINE_PARSE_SQL),
    (SJ.stat_line_quarantine, SS.STAT_LINE_QUARANTINE_SQL),
    (SJ.consolidate_stats_files, SS.CONSOLIDATED_STATS_SQL),
    (SJ.copied_stats_files, SS.FILE_COPIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), folder, sql)
