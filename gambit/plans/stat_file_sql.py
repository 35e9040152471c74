"""Reference SQL (DuckDB dialect) for the statistics-file jobs, over ``stat_lines``.

Written independently of the Spark code (list indexing instead of column
builders); tests run it in DuckDB and compare results.
"""

from __future__ import annotations

_NUMBER = r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*"
_WS = "' \t\r\n'"


def _num(i: int) -> str:
    return f"regexp_full_match(f[{i}], '{_NUMBER}')"


def _val(i: int) -> str:
    return f"CAST(trim(f[{i}], {_WS}) AS DOUBLE)"


_KEPT = """
    SELECT file_path, line_no, line, string_split(line, '|') AS f
    FROM stat_lines
    WHERE NOT contains(line, 'opening|eco|tempo') AND length(line) > 10
"""

_VALID = " AND ".join(["len(f) = 15"] + [_num(i) for i in (7, 8, 9, 10, 11, 14, 15)])

STAT_LINE_PARSE_SQL = f"""
WITH kept AS ({_KEPT})
SELECT file_path, line_no, f[1] AS opening, f[2] AS eco, f[3] AS tempo, f[4] AS avg_elo_class,
       f[5] AS rating_diff_class,
       {_val(7)} AS score,
       CAST(trunc({_val(8)}) AS BIGINT) AS game_count,
       CAST(trunc({_val(9)}) AS BIGINT) AS draw_count,
       CAST(trunc({_val(10)}) AS BIGINT) AS white_win_count,
       CAST(trunc({_val(11)}) AS BIGINT) AS black_win_count,
       {_val(14)} AS sum_white_elo,
       {_val(15)} AS sum_black_elo
FROM kept
WHERE {_VALID}
"""

STAT_LINE_QUARANTINE_SQL = f"""
WITH kept AS ({_KEPT})
SELECT file_path, line_no,
       CASE WHEN len(f) <> 15 THEN 'field_count' ELSE 'bad_number' END AS reason,
       CAST(len(f) AS INTEGER) AS fields, line
FROM kept
WHERE NOT ({_VALID})
"""

CONSOLIDATED_STATS_SQL = f"""
WITH parsed AS ({STAT_LINE_PARSE_SQL})
SELECT opening, eco, tempo, avg_elo_class, rating_diff_class,
       CASE WHEN sum(game_count) = 0 THEN NULL ELSE sum(score) / sum(game_count) END AS average_score,
       sum(score) AS score,
       CAST(sum(game_count) AS BIGINT) AS game_count,
       CAST(sum(draw_count) AS BIGINT) AS draw_count,
       CAST(sum(white_win_count) AS BIGINT) AS white_win_count,
       CAST(sum(black_win_count) AS BIGINT) AS black_win_count,
       CASE WHEN sum(game_count) = 0 THEN NULL ELSE sum(sum_white_elo) / sum(game_count) END AS average_white_elo,
       CASE WHEN sum(game_count) = 0 THEN NULL ELSE sum(sum_black_elo) / sum(game_count) END AS average_black_elo,
       sum(sum_white_elo) AS sum_white_elo,
       sum(sum_black_elo) AS sum_black_elo
FROM parsed
GROUP BY ALL
"""

FILE_COPIES_SQL = """
WITH content AS (
    SELECT file_path, string_agg(line, chr(10) ORDER BY line_no) AS body, count(*) AS lines
    FROM stat_lines GROUP BY file_path
),
grouped AS (
    SELECT file_path, lines, min(file_path) OVER (PARTITION BY body) AS group_path,
           count(*) OVER (PARTITION BY body) AS copies
    FROM content
)
SELECT file_path, group_path, CAST(copies AS INTEGER) AS copies, CAST(lines AS BIGINT) AS lines
FROM grouped WHERE copies > 1
"""

STATS_INVARIANT_VIOLATIONS_SQL = f"""
WITH parsed AS ({STAT_LINE_PARSE_SQL}),
flags AS (
    SELECT file_path, line_no,
           game_count <> white_win_count + draw_count + black_win_count AS count_sum,
           score <> white_win_count + draw_count / 2 AS score_sum,
           least(score, game_count, draw_count, white_win_count, black_win_count, sum_white_elo, sum_black_elo) < 0
               AS negative
    FROM parsed
)
SELECT file_path, line_no,
       concat_ws(',', CASE WHEN count_sum THEN 'count_sum' END, CASE WHEN score_sum THEN 'score_sum' END,
                 CASE WHEN negative THEN 'negative' END) AS violations
FROM flags WHERE count_sum OR score_sum OR negative
"""

STATS_FILE_COVERAGE_SQL = f"""
WITH parsed AS ({STAT_LINE_PARSE_SQL}),
bad AS ({STAT_LINE_QUARANTINE_SQL}),
files AS (
    SELECT file_path, count(*) AS lines, bool_or(contains(line, 'opening|eco|tempo')) AS has_header
    FROM stat_lines GROUP BY file_path
),
d AS (SELECT file_path, count(*) AS data_lines, sum(game_count) AS games FROM parsed GROUP BY file_path),
b AS (SELECT file_path, count(*) AS bad_lines FROM bad GROUP BY file_path)
SELECT f.file_path,
       nullif(regexp_extract(f.file_path, '(\\d{{4}}-\\d{{2}})OpeningsFile', 1), '') AS month,
       f.lines, coalesce(d.data_lines, 0) AS data_lines, coalesce(b.bad_lines, 0) AS bad_lines,
       coalesce(d.games, 0) AS games, f.has_header
FROM files f LEFT JOIN d USING (file_path) LEFT JOIN b USING (file_path)
"""

_DISTINCT_LINES = """
    SELECT s.* FROM stat_lines s
    WHERE s.file_path NOT IN (
        SELECT file_path FROM (
            SELECT file_path, min(file_path) OVER (PARTITION BY body) AS keep
            FROM (SELECT file_path, string_agg(line, chr(10) ORDER BY line_no) AS body FROM stat_lines GROUP BY file_path)
        ) WHERE file_path <> keep
    )
"""

CONSOLIDATE_DISTINCT_FILES_SQL = CONSOLIDATED_STATS_SQL.replace(
    "FROM stat_lines\n    WHERE NOT contains", f"FROM ({_DISTINCT_LINES}) AS distinct_lines\n    WHERE NOT contains"
)

_REPORT_LINE = (
    "opening || ' : ' || CAST(t // 1000 AS VARCHAR) || '.' || lpad(CAST(t % 1000 AS VARCHAR), 3, '0')"
    " || ' from ' || CAST(n AS VARCHAR) || ' games'"
)

CONSOLIDATED_OPENING_REPORT_SQL = f"""
WITH stats AS ({CONSOLIDATED_STATS_SQL}),
per AS (SELECT opening, sum(score) AS s, sum(game_count) AS n FROM stats GROUP BY opening HAVING sum(game_count) > 100),
fmt AS (SELECT *, (CAST(2000 * s AS BIGINT) + n) // (2 * n) AS t FROM per)
SELECT opening, {_REPORT_LINE} AS line, s / n AS average_score, n AS game_count,
       CAST(rank() OVER (ORDER BY s / n) AS INTEGER) AS rank
FROM fmt
"""

HEADINGS_SQL = """
SELECT * FROM (VALUES ('UltraBullet', 'ultraBullet performance'), ('Bullet', 'bullet performance'),
                      ('Blitz', 'blitz performance'), ('Classical', 'classical performance')) AS h(tempo, line)
"""


def tempo_report_sql(rows_sql: str) -> str:
    """Sectioned report over rows (tempo, opening, score, game_count) from ``rows_sql``."""
    return f"""
WITH rows_in AS ({rows_sql}),
per AS (SELECT tempo, opening, sum(score) AS s, sum(game_count) AS n FROM rows_in
        WHERE tempo IN ('UltraBullet', 'Bullet', 'Blitz', 'Classical') GROUP BY ALL HAVING sum(game_count) > 100),
fmt AS (SELECT *, (CAST(2000 * s AS BIGINT) + n) // (2 * n) AS t FROM per)
SELECT tempo, opening, {_REPORT_LINE} AS line, s / n AS average_score, n AS game_count,
       CAST(rank() OVER (PARTITION BY tempo ORDER BY s / n) AS INTEGER) AS rank
FROM fmt
UNION ALL
SELECT tempo, NULL, line, NULL, NULL, 0 FROM ({HEADINGS_SQL})
"""


CONSOLIDATED_TEMPO_REPORT_SQL = tempo_report_sql(CONSOLIDATED_STATS_SQL)
