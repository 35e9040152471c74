"""Column names, labels and file-format constants shared by every job."""

from __future__ import annotations

# The five grouping keys of a statistics row, in file order.
KEYS = ["opening", "eco", "tempo", "avg_elo_class", "rating_diff_class"]

# The seven additive measures of a statistics row.
MEASURES = [
    "score",
    "game_count",
    "draw_count",
    "white_win_count",
    "black_win_count",
    "sum_white_elo",
    "sum_black_elo",
]
COUNT_MEASURES = ["game_count", "draw_count", "white_win_count", "black_win_count"]

# Full statistics row: keys, then the fifteen file fields in file order.
STATS_COLUMNS = KEYS + [
    "average_score",
    "score",
    "game_count",
    "draw_count",
    "white_win_count",
    "black_win_count",
    "average_white_elo",
    "average_black_elo",
    "sum_white_elo",
    "sum_black_elo",
]

# Spark DDL of a statistics row.
STATS_DDL = ", ".join(
    f"{c} {'string' if c in KEYS else 'bigint' if c in COUNT_MEASURES else 'double'}" for c in STATS_COLUMNS
)

# Header line of a statistics file (field names as the file format spells them).
STATS_FILE_HEADER = (
    "opening|eco|tempo|avgEloClass|ratingDiffClass|averageScore|score|count|drawCount|"
    "whiteWinCount|blackWinCount|averageWhiteElo|averageBlackElo|sumWhiteElo|sumBlackElo"
)
# Any line holding this text is treated as a header, wherever it occurs in a file.
HEADER_MARK = "opening|eco|tempo"

# Zero-based file positions of the additive measures; positions 5, 11 and 12 hold
# stored averages, which are never read.
FILE_MEASURE_POSITIONS = {
    "score": 6,
    "game_count": 7,
    "draw_count": 8,
    "white_win_count": 9,
    "black_win_count": 10,
    "sum_white_elo": 13,
    "sum_black_elo": 14,
}
FILE_FIELDS = 15

# Record delimiter of a PGN archive: a game starts at the Event tag.
GAME_DELIMITER = "[Event "

# Speed classes in match order: UltraBullet must be tested before Bullet.
TEMPOS = ["UltraBullet", "Bullet", "Blitz", "Classical"]
# Section headings of the sectioned report, one per named tempo, in report order.
TEMPO_HEADINGS = {
    "UltraBullet": "ultraBullet performance",
    "Bullet": "bullet performance",
    "Blitz": "blitz performance",
    "Classical": "classical performance",
}
UNKNOWN = "?"

# Average-rating bands: (upper bound exclusive, label); the mean is not rounded.
RATING_BANDS = [
    (1200, "0-1199"),
    (1400, "1200-1399"),
    (1600, "1400-1599"),
    (1800, "1600-1799"),
    (2000, "1800-1999"),
    (2200, "2000-2199"),
    (2400, "2200-2399"),
]
TOP_BAND = "2400+"
BAND_LABELS = [label for _, label in RATING_BANDS] + [TOP_BAND, UNKNOWN]

# Rating-gap classes: below 100 points the sides are even; otherwise the stronger
# side followed by the size class (the +200 and +400 labels name the middle of
# their range).
EVEN_GAP = "White=Black"
GAP_SIZES = [(300, "+200"), (500, "+400")]
LARGEST_GAP = "+500+"

# Report threshold: a group needs more than this many games to be ranked.
REPORT_MIN_GAMES = 100
