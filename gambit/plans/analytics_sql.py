"""Reference SQL (DuckDB dialect) for the analytics, data-quality and feed jobs.

Written independently of the Spark code from the query definitions; tests run
each constant in DuckDB over the same tables and compare with the job.
"""

from __future__ import annotations

from gambit.plans import stat_file_sql
from gambit.plans.archive_sql import _CLASSIFIED, GAMES_SQL, OPENING_STATS_SQL, RECORDS_SQL, classified_sql


def _header(name: str) -> str:
    """Value of the first line starting with [name " : up to the next quote on that line."""
    line = f"regexp_extract(record, '(?m)^\\[{name} \"([^\\n]*)', 1)"
    present = f"regexp_matches(record, '(?m)^\\[{name} \"')"
    return f"CASE WHEN {present} AND strpos({line}, '\"') > 0 THEN left({line}, strpos({line}, '\"') - 1) END"


_DATE_OK = "regexp_full_match(utc_date, '\\d{4}\\.\\d{2}\\.\\d{2}') AND regexp_full_match(utc_time, '\\d{2}:\\d{2}:\\d{2}')"

_HEADERS = f"""
headers AS (
    SELECT page_id, seq,
           {_header('Site')} AS site, {_header('White')} AS white, {_header('Black')} AS black,
           {_header('Result')} AS result_tag, {_header('TimeControl')} AS time_control,
           {_header('Termination')} AS termination,
           {_header('UTCDate')} AS utc_date, {_header('UTCTime')} AS utc_time
    FROM classified
),
headers2 AS (
    SELECT *,
           CASE WHEN site IS NULL THEN NULL
                WHEN strpos(site, '/') = 0 THEN site
                ELSE regexp_extract(site, '([^/]*)$', 1) END AS game_id,
           CASE WHEN {_DATE_OK} THEN try_strptime(utc_date || ' ' || utc_time, '%Y.%m.%d %H:%M:%S') END AS started_at
    FROM headers
),
wide AS (
    SELECT c.*, h.game_id, h.white, h.black, h.result_tag, h.time_control, h.termination, h.started_at,
           strftime(h.started_at, '%Y-%m') AS game_month,
           regexp_extract(c.archive, '(\\d{{4}}-\\d{{2}})', 1) AS month,
           CASE WHEN c.score = 0.5 THEN 1 ELSE 0 END AS d_cnt,
           CASE WHEN c.score = 1.0 THEN 1 ELSE 0 END AS w_cnt,
           CASE WHEN c.score = 0.0 THEN 1 ELSE 0 END AS b_cnt
    FROM classified c JOIN headers2 h USING (page_id, seq)
),
games AS (SELECT * FROM wide WHERE reason IS NULL)
"""

_BASE = _CLASSIFIED.rstrip() + ",\n" + _HEADERS

GAME_HEADER_FIELDS_SQL = _BASE + """
SELECT page_id, seq, game_id, white, black, result_tag, started_at, time_control, termination FROM wide
"""

PLAYER_RATINGS_SQL = _CLASSIFIED + """
SELECT page_id, seq, w AS white_elo, b AS black_elo,
       coalesce(NOT contains(wt, '?'), false) AS white_known,
       coalesce(NOT contains(bt, '?'), false) AS black_known
FROM classified
"""

RATING_CLASSES_SQL = _CLASSIFIED + """
SELECT page_id, seq, avg_elo_class, rating_diff_class FROM classified WHERE w_ok AND b_ok
"""

TEMPO_OUTCOME_SUMMARY_SQL = _CLASSIFIED + """
SELECT tempo, count(*) AS games,
       count_if(contains(record, '1-0')) AS white_wins,
       count_if(contains(record, '0-1')) AS black_wins,
       count_if(contains(record, '1/2-1/2')) AS draws
FROM classified GROUP BY tempo
"""

_STATS_OF = """
SELECT {keys}
       sum(score) / count(*) AS average_score, sum(score) AS score, count(*) AS game_count,
       sum(d_cnt) AS draw_count, sum(w_cnt) AS white_win_count, sum(b_cnt) AS black_win_count,
       sum(w) / count(*) AS average_white_elo, sum(b) / count(*) AS average_black_elo,
       sum(w) AS sum_white_elo, sum(b) AS sum_black_elo
FROM {source} GROUP BY ALL
"""

OPENING_STATS_BY_GAME_MONTH_SQL = _BASE + _STATS_OF.format(
    keys="game_month, opening, eco, tempo, avg_elo_class, rating_diff_class,", source="games"
)

RESULT_TAG_OPENING_STATS_SQL = (
    _BASE
    + """,
rescored AS (
    SELECT * REPLACE (
        CASE result_tag WHEN '1-0' THEN 1.0 WHEN '0-1' THEN 0.0 ELSE 0.5 END AS score,
        CASE WHEN result_tag = '1/2-1/2' THEN 1 ELSE 0 END AS d_cnt,
        CASE WHEN result_tag = '1-0' THEN 1 ELSE 0 END AS w_cnt,
        CASE WHEN result_tag = '0-1' THEN 1 ELSE 0 END AS b_cnt)
    FROM games WHERE result_tag IN ('1-0', '0-1', '1/2-1/2')
)"""
    + _STATS_OF.format(keys="opening, eco, tempo, avg_elo_class, rating_diff_class,", source="rescored")
)

DEDUPLICATED_OPENING_STATS_SQL = (
    _BASE
    + """,
kept AS (
    SELECT * FROM games
    QUALIFY game_id IS NULL OR row_number() OVER (PARTITION BY game_id ORDER BY page_id, seq) = 1
)"""
    + _STATS_OF.format(keys="opening, eco, tempo, avg_elo_class, rating_diff_class,", source="kept")
)

FREQUENT_GROUPS_SQL = (
    _BASE
    + ", stats AS ("
    + _STATS_OF.format(keys="opening, eco, tempo, avg_elo_class, rating_diff_class,", source="games")
    + ") SELECT * FROM stats WHERE game_count > 100"
)

STATS_BY_POPULARITY_SQL = (
    _BASE
    + ", stats AS ("
    + _STATS_OF.format(keys="opening, eco, tempo, avg_elo_class, rating_diff_class,", source="games")
    + """)
SELECT opening, eco, tempo, avg_elo_class, rating_diff_class, game_count, average_score,
       rank() OVER (ORDER BY game_count) AS popularity_rank
FROM stats"""
)

MONTHLY_OPENING_SHARE_SQL = _BASE + """,
per AS (SELECT month, opening, count(*) AS games FROM games GROUP BY ALL),
share AS (SELECT *, games / sum(games) OVER (PARTITION BY month) AS share FROM per)
SELECT s.month, s.opening, s.games, s.share, p.share AS previous_share, s.share - p.share AS change
FROM share s LEFT JOIN share p
  ON p.opening = s.opening
 AND p.month = strftime(strptime(s.month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m')
"""

OPENING_STATS_ROLLUP_SQL = _BASE + """
SELECT CAST((CASE WHEN grouping(opening) = 0 THEN 1 ELSE 0 END)
          + (CASE WHEN grouping(eco) = 0 THEN 2 ELSE 0 END)
          + (CASE WHEN grouping(tempo) = 0 THEN 4 ELSE 0 END)
          + (CASE WHEN grouping(avg_elo_class) = 0 THEN 8 ELSE 0 END)
          + (CASE WHEN grouping(rating_diff_class) = 0 THEN 16 ELSE 0 END) AS INTEGER) AS level,
       opening, eco, tempo, avg_elo_class, rating_diff_class,
       count(*) AS game_count, sum(score) AS score, sum(score) / count(*) AS average_score
FROM games
GROUP BY CUBE (opening, eco, tempo, avg_elo_class, rating_diff_class)
"""

ELO_EXPECTATION_BY_GAP_SQL = _BASE + """
SELECT rating_diff_class, count(*) AS game_count, sum(score) / count(*) AS observed,
       avg(1 / (1 + pow(10, (b - w) / 400))) AS expected,
       sum(score) / count(*) - avg(1 / (1 + pow(10, (b - w) / 400))) AS surplus
FROM games WHERE rating_diff_class <> '?' GROUP BY rating_diff_class
"""

TIME_CONTROL_STATS_SQL = _BASE + """
SELECT time_control, count(*) AS game_count, sum(score) / count(*) AS average_score,
       sum(d_cnt) / count(*) AS draw_rate, count(DISTINCT tempo) AS tempos
FROM games GROUP BY time_control
"""

TERMINATION_BY_TEMPO_SQL = _BASE + """,
per AS (SELECT tempo, termination, count(*) AS records FROM wide GROUP BY ALL)
SELECT tempo, termination, records, records / sum(records) OVER (PARTITION BY tempo) AS share FROM per
"""

WHITE_SCORE_BY_MONTH_SQL = _BASE + """
SELECT month, tempo, count(*) AS game_count, sum(score) / count(*) AS average_score,
       sum(d_cnt) / count(*) AS draw_rate
FROM games GROUP BY ALL
"""

UPSET_RATE_BY_GAP_SQL = _BASE + """
SELECT tempo, rating_diff_class, count(*) AS game_count,
       sum(CASE WHEN rating_diff_class LIKE 'White+%' THEN b_cnt ELSE w_cnt END) AS upsets,
       sum(d_cnt) AS draws,
       sum(CASE WHEN rating_diff_class LIKE 'White+%' THEN b_cnt ELSE w_cnt END) / count(*) AS upset_rate
FROM games WHERE rating_diff_class NOT IN ('White=Black', '?') GROUP BY ALL
"""

ECO_RANKING_SQL = _BASE + """,
per AS (SELECT eco, count(*) AS game_count, sum(score) / count(*) AS average_score,
               count(DISTINCT opening) AS openings FROM games GROUP BY eco HAVING count(*) > 100)
SELECT *, CAST(rank() OVER (ORDER BY average_score) AS INTEGER) AS rank FROM per
"""

OPENING_FAMILY_RANKING_SQL = _BASE + """,
fam AS (
    SELECT *, trim(regexp_replace(split_part(opening, ':', 1), ' #[0-9]+$', ''), ' ') AS family FROM games
),
per AS (SELECT family, count(*) AS game_count, sum(score) / count(*) AS average_score,
               count(DISTINCT opening) AS variations FROM fam GROUP BY family HAVING count(*) > 100)
SELECT *, CAST(rank() OVER (ORDER BY average_score) AS INTEGER) AS rank FROM per
"""

DRAW_RATE_RANKING_SQL = _BASE + """,
per AS (SELECT opening, count(*) AS game_count, sum(d_cnt) AS draw_count, sum(d_cnt) / count(*) AS draw_rate
        FROM games GROUP BY opening HAVING count(*) > 100)
SELECT *, CAST(rank() OVER (ORDER BY draw_rate DESC) AS INTEGER) AS rank FROM per
"""

BAND_GAP_SCORES_SQL = _BASE + """
SELECT avg_elo_class, rating_diff_class, count(*) AS game_count, sum(score) / count(*) AS average_score,
       sum(w_cnt) / count(*) AS white_win_rate, sum(d_cnt) / count(*) AS draw_rate,
       sum(b_cnt) / count(*) AS black_win_rate
FROM games GROUP BY ALL
"""

TEMPO_GAP_SCORES_SQL = _BASE + """
SELECT tempo, rating_diff_class, count(*) AS game_count, sum(score) / count(*) AS average_score,
       sum(d_cnt) / count(*) AS draw_rate
FROM games GROUP BY ALL
"""

TOP_OPENINGS_PER_BAND_SQL = _BASE + """,
per AS (SELECT avg_elo_class, opening, count(*) AS game_count, sum(score) / count(*) AS average_score
        FROM games GROUP BY ALL),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY avg_elo_class ORDER BY game_count DESC) AS INTEGER) AS rank
           FROM per)
SELECT * FROM ranked WHERE rank <= 10
"""

OPENING_VS_TEMPO_BASELINE_SQL = _BASE + """,
named AS (SELECT * FROM games WHERE tempo IN ('UltraBullet', 'Bullet', 'Blitz', 'Classical')),
base AS (SELECT tempo, sum(score) / count(*) AS tempo_average FROM named GROUP BY tempo),
per AS (SELECT tempo, opening, count(*) AS game_count, sum(score) / count(*) AS average_score
        FROM named GROUP BY ALL HAVING count(*) > 100)
SELECT p.tempo, p.opening, p.game_count, p.average_score, b.tempo_average, p.average_score - b.tempo_average AS delta
FROM per p JOIN base b USING (tempo)
"""

RARE_OPENING_SHARE_SQL = _BASE + """,
named AS (SELECT * FROM games WHERE tempo IN ('UltraBullet', 'Bullet', 'Blitz', 'Classical')),
per AS (SELECT tempo, opening, count(*) AS n FROM named GROUP BY ALL)
SELECT tempo, sum(n) AS games, sum(CASE WHEN n <= 100 THEN n ELSE 0 END) AS rare_games,
       count_if(n <= 100) AS rare_openings,
       sum(CASE WHEN n <= 100 THEN n ELSE 0 END) / sum(n) AS rare_share
FROM per GROUP BY tempo
"""

OPENING_RATING_PROFILE_SQL = _BASE + """,
flags AS (SELECT *, NOT contains(wt, '?') AND NOT contains(bt, '?') AS rated FROM games)
SELECT opening, count(*) AS game_count, count_if(rated) AS rated_games,
       avg(CASE WHEN rated THEN w END) AS avg_white_elo, avg(CASE WHEN rated THEN b END) AS avg_black_elo,
       avg(CASE WHEN rated THEN w - b END) AS avg_gap
FROM flags GROUP BY opening
"""

OPENING_BAND_MATRIX_SQL = _BASE + """,
qualified AS (SELECT opening FROM games GROUP BY opening HAVING count(*) > 100),
grid AS (SELECT opening, unnest(['0-1199', '1200-1399', '1400-1599', '1600-1799', '1800-1999', '2000-2199',
                                 '2200-2399', '2400+', '?']) AS avg_elo_class FROM qualified),
per AS (SELECT opening, avg_elo_class, count(*) AS n, sum(score) AS s FROM games GROUP BY ALL)
SELECT g.opening, g.avg_elo_class, coalesce(per.n, 0) AS game_count, per.s / per.n AS average_score
FROM grid g LEFT JOIN per ON per.opening = g.opening AND per.avg_elo_class = g.avg_elo_class
"""

ECO_NAME_CONFLICTS_SQL = _BASE + """,
g AS (SELECT * FROM games WHERE eco <> '?' AND opening <> '?')
SELECT 'eco' AS kind, eco AS value, count(DISTINCT opening) AS variants, count(*) AS games
FROM g GROUP BY eco HAVING count(DISTINCT opening) > 1
UNION ALL
SELECT 'opening' AS kind, opening AS value, count(DISTINCT eco) AS variants, count(*) AS games
FROM g GROUP BY opening HAVING count(DISTINCT eco) > 1
"""

DUPLICATE_GAMES_SQL = _BASE + """
SELECT game_id, count(*) AS occurrences, count(DISTINCT page_id) AS pages,
       count(DISTINCT record) = 1 AS identical
FROM wide WHERE game_id IS NOT NULL GROUP BY game_id HAVING count(*) > 1
"""

ARCHIVE_VALIDATION_SUMMARY_SQL = _BASE + """,
p AS (SELECT archive, count(*) AS pages, min(received_at) AS first_received, max(received_at) AS last_received
      FROM pgn_pages GROUP BY archive),
r AS (SELECT archive, count(*) AS records, count_if(reason IS NOT NULL) AS malformed,
             count(DISTINCT game_id) AS distinct_games, count(game_id) AS with_id
      FROM wide GROUP BY archive)
SELECT p.archive, p.pages, coalesce(r.records, 0) AS records, coalesce(r.malformed, 0) AS malformed,
       coalesce(r.distinct_games, 0) AS distinct_games,
       coalesce(r.with_id, 0) - coalesce(r.distinct_games, 0) AS repeated_records,
       p.first_received, p.last_received
FROM p LEFT JOIN r USING (archive)
"""

MONTH_BOUNDARY_GAMES_SQL = _BASE + """
SELECT page_id, seq, game_id, month AS archive_month, game_month, started_at
FROM wide WHERE started_at IS NOT NULL AND game_month IS DISTINCT FROM month
"""

RATING_TEXT_ANOMALIES_SQL = _CLASSIFIED + """,
sides AS (
    SELECT archive, 'white' AS side, wt AS value FROM classified
    UNION ALL
    SELECT archive, 'black' AS side, bt AS value FROM classified
)
SELECT archive, side, value, count(*) AS records
FROM sides WHERE value IS NULL OR NOT regexp_full_match(value, '[0-9]+')
GROUP BY ALL
"""

LATE_PAGES_SQL = """
SELECT p.page_id, p.archive, p.received_at, c.published_at,
       (epoch_us(p.received_at) - epoch_us(c.published_at)) / 86400000000.0 AS delay_days,
       coalesce(c.republished_at IS NOT NULL AND p.received_at >= c.republished_at, false) AS after_republish
FROM pgn_pages p LEFT JOIN archive_catalog c USING (archive)
WHERE c.published_at IS NULL OR p.received_at > c.published_at + INTERVAL 7 DAY
"""

CATALOG_COVERAGE_SQL = f"""
WITH recs AS ({RECORDS_SQL}),
p AS (SELECT archive, count(*) AS pages FROM pgn_pages GROUP BY archive),
r AS (SELECT archive, count(*) AS records FROM recs GROUP BY archive)
SELECT coalesce(p.archive, c.archive) AS archive, c.archive IS NOT NULL AS in_catalog,
       coalesce(p.pages, 0) AS pages, coalesce(r.records, 0) AS records, c.month_start
FROM p LEFT JOIN r USING (archive) FULL JOIN archive_catalog c ON c.archive = p.archive
"""

FEED_REDELIVERY_STATS_SQL = """
WITH f AS (SELECT *, date_trunc('hour', received_at) AS hour FROM game_feed),
firsts AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY game_ref ORDER BY delivery_id, received_at) = 1),
r AS (SELECT hour, count(*) AS rows FROM f GROUP BY hour),
n AS (SELECT hour, count(*) AS new_games FROM firsts GROUP BY hour)
SELECT r.hour, r.rows, coalesce(n.new_games, 0) AS new_games, r.rows - coalesce(n.new_games, 0) AS repeats
FROM r LEFT JOIN n USING (hour)
"""



TEMPO_PERFORMANCE_REPORT_SQL = stat_file_sql.tempo_report_sql(GAMES_SQL)

STATS_VS_ARCHIVE_RECONCILIATION_SQL = f"""
WITH parsed AS ({stat_file_sql.STAT_LINE_PARSE_SQL}),
g AS ({GAMES_SQL}),
stored AS (
    SELECT nullif(regexp_extract(file_path, '(\\d{{4}}-\\d{{2}})OpeningsFile', 1), '') AS month,
           opening, eco, tempo, avg_elo_class, rating_diff_class,
           sum(game_count) AS stored_games, sum(score) AS stored_score
    FROM parsed GROUP BY ALL
),
archived AS (
    SELECT regexp_extract(archive, '(\\d{{4}}-\\d{{2}})', 1) AS month,
           opening, eco, tempo, avg_elo_class, rating_diff_class,
           count(*) AS archive_games, sum(score) AS archive_score
    FROM g GROUP BY ALL
),
months AS (SELECT month FROM stored INTERSECT SELECT month FROM archived)
SELECT coalesce(s.month, a.month) AS month, coalesce(s.opening, a.opening) AS opening,
       coalesce(s.eco, a.eco) AS eco, coalesce(s.tempo, a.tempo) AS tempo,
       coalesce(s.avg_elo_class, a.avg_elo_class) AS avg_elo_class,
       coalesce(s.rating_diff_class, a.rating_diff_class) AS rating_diff_class,
       coalesce(s.stored_games, 0) AS stored_games, coalesce(a.archive_games, 0) AS archive_games,
       coalesce(s.stored_score, 0) AS stored_score, coalesce(a.archive_score, 0) AS archive_score
FROM (SELECT * FROM stored WHERE month IN (SELECT month FROM months)) s
FULL JOIN (SELECT * FROM archived WHERE month IN (SELECT month FROM months)) a
  ON s.month = a.month AND s.opening = a.opening AND s.eco = a.eco AND s.tempo = a.tempo
 AND s.avg_elo_class = a.avg_elo_class AND s.rating_diff_class = a.rating_diff_class
WHERE coalesce(s.stored_games, 0) <> coalesce(a.archive_games, 0)
"""

STATS_ROUNDTRIP_SQL = f"""
SELECT opening, eco, tempo, avg_elo_class, rating_diff_class, score, game_count, draw_count,
       white_win_count, black_win_count, sum_white_elo, sum_black_elo
FROM ({OPENING_STATS_SQL})
"""

PAGES_STREAM_OPENING_STATS_SQL = OPENING_STATS_SQL

RUNNING_STATS_MERGE_SQL = stat_file_sql.CONSOLIDATED_STATS_SQL

MONTHLY_STATS_REFRESH_SQL = (
    _BASE
    + ", stats AS ("
    + _STATS_OF.format(keys="archive, opening, eco, tempo, avg_elo_class, rating_diff_class,", source="games")
    + """)
SELECT s.archive, c.month_start, s.* EXCLUDE (archive)
FROM stats s LEFT JOIN archive_catalog c USING (archive)"""
)

TAG_INVENTORY_SQL = f"""
WITH recs AS ({RECORDS_SQL}),
lines AS (
    SELECT page_id, seq, regexp_replace(unnest(string_split('[Event ' || record, chr(10))), '\\r$', '') AS line
    FROM recs
),
tags AS (
    SELECT page_id, seq, regexp_extract(line, '^\\[([A-Za-z0-9_]+) "(.*)"\\]$', 1) AS tag,
           regexp_extract(line, '^\\[([A-Za-z0-9_]+) "(.*)"\\]$', 2) AS value
    FROM lines WHERE regexp_full_match(line, '\\[([A-Za-z0-9_]+) "(.*)"\\]')
)
SELECT tag, count(DISTINCT (page_id, seq)) AS records, count(*) AS occurrences, count_if(value = '') AS empty_values
FROM tags GROUP BY tag
"""

# ------------------------------------------------------------------ the feed: first delivery per game

_FIRSTS = """
    SELECT * FROM game_feed
    QUALIFY row_number() OVER (PARTITION BY game_ref ORDER BY delivery_id, received_at) = 1
"""
_FEED_RECORDS = f"SELECT delivery_id AS page_id, 1 AS seq, 'feed' AS archive, record FROM ({_FIRSTS})"
_FEED_BASE = (
    classified_sql(_FEED_RECORDS).rstrip()
    + ",\n"
    + _HEADERS
    + f""",
firsts AS ({_FIRSTS}),
feed_games AS (
    SELECT f.game_ref, f.delivery_id, f.received_at, g.*
    FROM firsts f JOIN games g ON g.page_id = f.delivery_id
)
"""
)

FEED_OUTCOME_SUMMARY_SQL = f"""
SELECT count(*) AS games, count_if(contains(record, '1-0')) AS white_wins,
       count_if(contains(record, '0-1')) AS black_wins, count_if(contains(record, '1/2-1/2')) AS draws
FROM ({_FIRSTS})
"""

FEED_OPENING_STATS_SQL = _FEED_BASE + _STATS_OF.format(
    keys="opening, eco, tempo, avg_elo_class, rating_diff_class,", source="games"
)

FEED_GAME_SINK_SQL = _FEED_BASE + """
SELECT game_ref, delivery_id, received_at, opening, eco, tempo, avg_elo_class, rating_diff_class, score,
       d_cnt AS draw_count, w_cnt AS white_win_count, b_cnt AS black_win_count,
       w AS sum_white_elo, b AS sum_black_elo
FROM feed_games
"""

FEED_HOURLY_TEMPO_COUNTS_SQL = _FEED_BASE + """
SELECT date_trunc('hour', started_at) AS hour, tempo, count(*) AS games,
       count_if(score = 1.0) AS white_wins, count_if(score = 0.5) AS draws
FROM wide WHERE started_at IS NOT NULL GROUP BY ALL
"""

FEED_LATE_ARRIVALS_SQL = _FEED_BASE + """
SELECT f.game_ref, w.tempo, w.started_at, f.received_at,
       (epoch_us(f.received_at) - epoch_us(w.started_at::TIMESTAMPTZ)) / 60000000.0 AS delay_minutes
FROM firsts f JOIN wide w ON w.page_id = f.delivery_id
WHERE w.started_at IS NOT NULL
  AND (epoch_us(f.received_at) - epoch_us(w.started_at::TIMESTAMPTZ)) / 60000000.0 > 120
"""

OPENING_SCORE_INTERVALS_SQL = _BASE + """,
per AS (SELECT opening, count(*) AS game_count, sum(score) / count(*) AS p FROM games
        GROUP BY opening HAVING count(*) > 100)
SELECT opening, game_count, p AS average_score,
       ((p + 1.959963984540054^2 / (2 * game_count))
        - 1.959963984540054 * sqrt(p * (1 - p) / game_count + 1.959963984540054^2 / (4 * game_count * game_count)))
           / (1 + 1.959963984540054^2 / game_count) AS low,
       ((p + 1.959963984540054^2 / (2 * game_count))
        + 1.959963984540054 * sqrt(p * (1 - p) / game_count + 1.959963984540054^2 / (4 * game_count * game_count)))
           / (1 + 1.959963984540054^2 / game_count) AS high
FROM per
"""

PLAYER_REPERTOIRE_SQL = _BASE + """,
sides AS (
    SELECT white AS player, 'white' AS colour, opening, score AS s FROM games WHERE white IS NOT NULL
    UNION ALL
    SELECT black AS player, 'black' AS colour, opening, 1 - score AS s FROM games WHERE black IS NOT NULL
),
per AS (SELECT player, colour, opening, count(*) AS games, sum(s) / count(*) AS player_score FROM sides GROUP BY ALL),
kept AS (SELECT * FROM per WHERE player IN (SELECT player FROM per GROUP BY player HAVING sum(games) >= 20)),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY player, colour ORDER BY games DESC) AS INTEGER) AS rank FROM kept)
SELECT * FROM ranked WHERE rank <= 5
"""

OPENING_TREND_BREAKS_SQL = f"""
WITH shares AS ({MONTHLY_OPENING_SHARE_SQL}),
changes AS (SELECT * FROM shares WHERE change IS NOT NULL),
others AS (
    SELECT a.month, a.opening, count(*) AS n, avg(b.change) AS mean, var_samp(b.change) AS spread
    FROM changes a JOIN changes b ON a.opening = b.opening AND a.month <> b.month
    GROUP BY ALL HAVING count(*) >= 5
),
scored AS (
    SELECT c.*, (share + previous_share) / 2 AS p, mean, spread
    FROM changes c JOIN others o ON c.month = o.month AND c.opening = o.opening
)
SELECT month, opening, games, share, previous_share, change,
       (change - mean) / sqrt(greatest(spread, 2 * p * (1 - p) * share / games)) AS z
FROM scored WHERE p < 1 AND abs(change - mean) >= 3 * sqrt(greatest(spread, 2 * p * (1 - p) * share / games))
"""

RATING_BAND_TRANSITION_SQL = _BASE + """,
sides AS (
    SELECT month, white AS player, w AS elo FROM games WHERE white IS NOT NULL AND NOT contains(wt, '?')
    UNION ALL
    SELECT month, black AS player, b AS elo FROM games WHERE black IS NOT NULL AND NOT contains(bt, '?')
),
per AS (SELECT player, month, avg(elo) AS m FROM sides GROUP BY ALL),
banded AS (
    SELECT player, month,
           CASE WHEN m < 1200 THEN '0-1199' WHEN m < 1400 THEN '1200-1399' WHEN m < 1600 THEN '1400-1599'
                WHEN m < 1800 THEN '1600-1799' WHEN m < 2000 THEN '1800-1999' WHEN m < 2200 THEN '2000-2199'
                WHEN m < 2400 THEN '2200-2399' ELSE '2400+' END AS band
    FROM per
),
pairs AS (
    SELECT a.band AS from_band, b.band AS to_band
    FROM banded a JOIN banded b
      ON a.player = b.player
     AND b.month = strftime(strptime(a.month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH, '%Y-%m')
),
counts AS (SELECT from_band, to_band, count(*) AS transitions FROM pairs GROUP BY ALL)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_band) AS share FROM counts
"""
