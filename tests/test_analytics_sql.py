"""Analytics, data-quality and feed jobs against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from gambit.plans import analytics_jobs as AJ
from gambit.plans import analytics_sql as Q
from gambit.plans import archive_jobs as A
from gambit.plans import feed_jobs as FJ
from gambit.plans import incremental as I
from gambit.plans import stat_file_jobs as SJ
from gambit.plans import stat_file_sql as SS
from tests.compare import assert_same

CASES = [
    (A.game_header_fields, Q.GAME_HEADER_FIELDS_SQL),
    (A.player_ratings, Q.PLAYER_RATINGS_SQL),
    (A.rating_classes, Q.RATING_CLASSES_SQL),
    (A.frequent_groups, Q.FREQUENT_GROUPS_SQL),
    (A.stats_by_popularity, Q.STATS_BY_POPULARITY_SQL),
    (AJ.tempo_outcome_summary, Q.TEMPO_OUTCOME_SUMMARY_SQL),
    (AJ.opening_stats_by_game_month, Q.OPENING_STATS_BY_GAME_MONTH_SQL),
    (AJ.result_tag_opening_stats, Q.RESULT_TAG_OPENING_STATS_SQL),
    (AJ.deduplicated_opening_stats, Q.DEDUPLICATED_OPENING_STATS_SQL),
    (AJ.monthly_opening_share, Q.MONTHLY_OPENING_SHARE_SQL),
    (AJ.opening_stats_rollup, Q.OPENING_STATS_ROLLUP_SQL),
    (AJ.elo_expectation_by_gap, Q.ELO_EXPECTATION_BY_GAP_SQL),
    (AJ.time_control_stats, Q.TIME_CONTROL_STATS_SQL),
    (AJ.termination_by_tempo, Q.TERMINATION_BY_TEMPO_SQL),
    (AJ.white_score_by_month, Q.WHITE_SCORE_BY_MONTH_SQL),
    (AJ.upset_rate_by_gap, Q.UPSET_RATE_BY_GAP_SQL),
    (AJ.eco_ranking, Q.ECO_RANKING_SQL),
    (AJ.opening_family_ranking, Q.OPENING_FAMILY_RANKING_SQL),
    (AJ.draw_rate_ranking, Q.DRAW_RATE_RANKING_SQL),
    (AJ.band_gap_scores, Q.BAND_GAP_SCORES_SQL),
    (AJ.tempo_gap_scores, Q.TEMPO_GAP_SCORES_SQL),
    (AJ.top_openings_per_band, Q.TOP_OPENINGS_PER_BAND_SQL),
    (AJ.opening_vs_tempo_baseline, Q.OPENING_VS_TEMPO_BASELINE_SQL),
    (AJ.rare_opening_share, Q.RARE_OPENING_SHARE_SQL),
    (AJ.opening_rating_profile, Q.OPENING_RATING_PROFILE_SQL),
    (AJ.opening_band_matrix, Q.OPENING_BAND_MATRIX_SQL),
    (AJ.eco_name_conflicts, Q.ECO_NAME_CONFLICTS_SQL),
    (AJ.duplicate_games, Q.DUPLICATE_GAMES_SQL),
    (AJ.archive_validation_summary, Q.ARCHIVE_VALIDATION_SUMMARY_SQL),
    (AJ.month_boundary_games, Q.MONTH_BOUNDARY_GAMES_SQL),
    (AJ.rating_text_anomalies, Q.RATING_TEXT_ANOMALIES_SQL),
    (AJ.late_pages, Q.LATE_PAGES_SQL),
    (AJ.catalog_coverage, Q.CATALOG_COVERAGE_SQL),
    (FJ.feed_redelivery_stats, Q.FEED_REDELIVERY_STATS_SQL),
    (FJ.feed_late_arrivals, Q.FEED_LATE_ARRIVALS_SQL),
    (A.tempo_performance_report, Q.TEMPO_PERFORMANCE_REPORT_SQL),
    (A.stats_roundtrip, Q.STATS_ROUNDTRIP_SQL),
    (A.tag_inventory, Q.TAG_INVENTORY_SQL),
    (SJ.stats_vs_archive_reconciliation, Q.STATS_VS_ARCHIVE_RECONCILIATION_SQL),
    (SJ.stats_invariant_violations, SS.STATS_INVARIANT_VIOLATIONS_SQL),
    (SJ.stats_file_coverage, SS.STATS_FILE_COVERAGE_SQL),
    (SJ.consolidate_distinct_files, SS.CONSOLIDATE_DISTINCT_FILES_SQL),
    (SJ.consolidated_opening_report, SS.CONSOLIDATED_OPENING_REPORT_SQL),
    (SJ.consolidated_tempo_report, SS.CONSOLIDATED_TEMPO_REPORT_SQL),
    (I.monthly_stats_refresh, Q.MONTHLY_STATS_REFRESH_SQL),
    (I.running_stats_merge, Q.RUNNING_STATS_MERGE_SQL),
    (AJ.opening_score_intervals, Q.OPENING_SCORE_INTERVALS_SQL),
    (AJ.player_repertoire, Q.PLAYER_REPERTOIRE_SQL),
    (AJ.opening_trend_breaks, Q.OPENING_TREND_BREAKS_SQL),
    (AJ.rating_band_transition, Q.RATING_BAND_TRANSITION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), folder, sql)
