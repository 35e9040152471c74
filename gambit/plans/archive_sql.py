"""Reference SQL (DuckDB dialect) for the archive jobs, over tables registered by name.

Each constant states what one job returns, written independently of the
Spark code: tag values come from position arithmetic instead of regular
expressions, records from list functions instead of a generator. Tests run
these in DuckDB over the same Parquet tables and compare the results.
"""

from __future__ import annotations

_NUMBER = r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*"


def _tag(name: str) -> str:
    """Value of tag ``name``: text between the two quotes after its first occurrence."""
    i = f"strpos(record, '{name}')"
    rest = f"substr(record, {i})"
    q1 = f"strpos({rest}, '\"')"
    after = f"substr({rest}, {q1} + 1)"
    q2 = f"strpos({after}, '\"')"
    value = f"left({after}, {q2} - 1)"
    return (
        f"CASE WHEN {i} = 0 OR {q1} = 0 OR {q2} = 0 THEN NULL "
        f"WHEN contains({value}, chr(10)) THEN '?' ELSE {value} END"
    )


RECORDS_SQL = """
WITH pieces AS (
    SELECT page_id, archive,
           list_filter(string_split(text, '[Event '),
                       lambda x: length(x) > 1 AND NOT regexp_full_match(x, '\\s*')) AS ps
    FROM pgn_pages
)
SELECT page_id, archive, CAST(unnest(range(1, len(ps) + 1)) AS INTEGER) AS seq, unnest(ps) AS record
FROM pieces
"""

def classified_sql(records_sql: str) -> str:
    """CTEs up to ``classified`` for records (page_id, seq, archive, record) from ``records_sql``."""
    return _CLASSIFIED_TEMPLATE.replace("{records}", records_sql)


_CLASSIFIED_TEMPLATE = f"""
WITH recs AS ({{records}}),
tags AS (
    SELECT page_id, seq, archive, record,
           {_tag('Opening')} AS opening,
           {_tag('ECO')} AS eco,
           {_tag('WhiteElo')} AS wt,
           {_tag('BlackElo')} AS bt,
           CASE WHEN strpos(record, ']') = 0 THEN NULL
                WHEN contains(left(record, strpos(record, ']') - 1), 'UltraBullet') THEN 'UltraBullet'
                WHEN contains(left(record, strpos(record, ']') - 1), 'Bullet') THEN 'Bullet'
                WHEN contains(left(record, strpos(record, ']') - 1), 'Blitz') THEN 'Blitz'
                WHEN contains(left(record, strpos(record, ']') - 1), 'Classical') THEN 'Classical'
                ELSE '?' END AS tempo,
           CASE WHEN contains(record, '1-0') THEN 1.0
                WHEN contains(record, '1/2-1/2') THEN 0.5 ELSE 0.0 END AS score
    FROM recs
),
rated AS (
    SELECT *,
           coalesce(contains(wt, '?') OR regexp_full_match(wt, '{_NUMBER}'), false) AS w_ok,
           coalesce(contains(bt, '?') OR regexp_full_match(bt, '{_NUMBER}'), false) AS b_ok,
           CASE WHEN contains(wt, '?') THEN 0.0
                WHEN regexp_full_match(wt, '{_NUMBER}') THEN CAST(trim(wt) AS DOUBLE) END AS w,
           CASE WHEN contains(bt, '?') THEN 0.0
                WHEN regexp_full_match(bt, '{_NUMBER}') THEN CAST(trim(bt) AS DOUBLE) END AS b
    FROM tags
),
classified AS (
    SELECT *,
           CASE WHEN NOT (w_ok AND b_ok) THEN NULL
                WHEN contains(wt, '?') OR contains(bt, '?') THEN '?'
                WHEN (w + b) / 2 < 1200 THEN '0-1199'
                WHEN (w + b) / 2 < 1400 THEN '1200-1399'
                WHEN (w + b) / 2 < 1600 THEN '1400-1599'
                WHEN (w + b) / 2 < 1800 THEN '1600-1799'
                WHEN (w + b) / 2 < 2000 THEN '1800-1999'
                WHEN (w + b) / 2 < 2200 THEN '2000-2199'
                WHEN (w + b) / 2 < 2400 THEN '2200-2399'
                ELSE '2400+' END AS avg_elo_class,
           CASE WHEN NOT (w_ok AND b_ok) THEN NULL
                WHEN contains(wt, '?') OR contains(bt, '?') THEN '?'
                WHEN abs(w - b) < 100 THEN 'White=Black'
                ELSE (CASE WHEN w > b THEN 'White' ELSE 'Black' END)
                     || (CASE WHEN abs(w - b) < 300 THEN '+200'
                              WHEN abs(w - b) < 500 THEN '+400' ELSE '+500+' END) END AS rating_diff_class,
           CASE WHEN tempo IS NULL THEN 'no_bracket'
                WHEN opening IS NULL THEN 'missing_opening'
                WHEN eco IS NULL THEN 'missing_eco'
                WHEN wt IS NULL THEN 'missing_white_elo'
                WHEN bt IS NULL THEN 'missing_black_elo'
                WHEN NOT w_ok THEN 'bad_white_elo'
                WHEN NOT b_ok THEN 'bad_black_elo' END AS reason
    FROM rated
)
"""

_CLASSIFIED = classified_sql(RECORDS_SQL)

GAMES_SQL = (
    _CLASSIFIED
    + """
SELECT page_id, seq, archive, opening, eco, tempo, avg_elo_class, rating_diff_class, score,
       CAST(1 AS BIGINT) AS game_count,
       CAST(score = 0.5 AS BIGINT) AS draw_count,
       CAST(score = 1.0 AS BIGINT) AS white_win_count,
       CAST(score = 0.0 AS BIGINT) AS black_win_count,
       w AS sum_white_elo, b AS sum_black_elo
FROM classified WHERE reason IS NULL
"""
)

MALFORMED_RECORDS_SQL = (
    _CLASSIFIED + "SELECT page_id, seq, archive, reason, record FROM classified WHERE reason IS NOT NULL"
)

TAG_VALUES_SQL = (
    _CLASSIFIED
    + "SELECT page_id, seq, opening, eco, wt AS white_elo_text, bt AS black_elo_text FROM classified"
)

TEMPO_CLASS_SQL = _CLASSIFIED + "SELECT page_id, seq, tempo FROM classified"

GAME_OUTCOME_SQL = (
    _CLASSIFIED
    + """
SELECT page_id, seq, score,
       CAST(score = 1.0 AS BIGINT) AS white_win,
       CAST(score = 0.5 AS BIGINT) AS draw,
       CAST(score = 0.0 AS BIGINT) AS black_win
FROM classified
"""
)

OPENING_STATS_SQL = f"""
WITH games AS ({GAMES_SQL})
SELECT opening, eco, tempo, avg_elo_class, rating_diff_class,
       sum(score) / sum(game_count) AS average_score,
       sum(score) AS score,
       CAST(sum(game_count) AS BIGINT) AS game_count,
       CAST(sum(draw_count) AS BIGINT) AS draw_count,
       CAST(sum(white_win_count) AS BIGINT) AS white_win_count,
       CAST(sum(black_win_count) AS BIGINT) AS black_win_count,
       sum(sum_white_elo) / sum(game_count) AS average_white_elo,
       sum(sum_black_elo) / sum(game_count) AS average_black_elo,
       sum(sum_white_elo) AS sum_white_elo,
       sum(sum_black_elo) AS sum_black_elo
FROM games
GROUP BY ALL
"""

OUTCOME_SUMMARY_SQL = f"""
WITH recs AS ({RECORDS_SQL})
SELECT CAST(count(*) AS BIGINT) AS games,
       CAST(count_if(contains(record, '1-0')) AS BIGINT) AS white_wins,
       CAST(count_if(contains(record, '0-1')) AS BIGINT) AS black_wins,
       CAST(count_if(contains(record, '1/2-1/2')) AS BIGINT) AS draws
FROM recs
"""

# Report lines: thousandths rounded half up with exact integer arithmetic
# (scores are multiples of one half).
OPENING_PERFORMANCE_REPORT_SQL = f"""
WITH games AS ({GAMES_SQL}),
per AS (
    SELECT opening, sum(score) AS s, CAST(count(*) AS BIGINT) AS n FROM games GROUP BY opening HAVING count(*) > 100
),
fmt AS (
    SELECT *, (CAST(2000 * s AS BIGINT) + n) // (2 * n) AS t FROM per
)
SELECT opening,
       opening || ' : ' || CAST(t // 1000 AS VARCHAR) || '.' || lpad(CAST(t % 1000 AS VARCHAR), 3, '0')
           || ' from ' || CAST(n AS VARCHAR) || ' games' AS line,
       s / n AS average_score,
       n AS game_count,
       CAST(rank() OVER (ORDER BY s / n) AS INTEGER) AS rank
FROM fmt
"""
