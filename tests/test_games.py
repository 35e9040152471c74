"""Record splitting and per-game classification on hand-built games."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gambit.operators import games as G
from gambit.operators import stats as S
from gambit.sources.archive import split_records
from tests import fixtures as X


def classified(spark, texts):
    return G.classify(split_records(X.pages(spark, texts)))


def test_every_class_label(spark):
    rows = {
        r["record"].split('"')[3].rsplit("/", 1)[1]: r
        for r in classified(spark, [X.page_text()]).collect()
    }
    assert len(rows) == len(X.GAMES)
    for g in X.GAMES:
        r = rows[g[0]]
        assert (r["tempo"], r["avg_elo_class"], r["rating_diff_class"], r["score"]) == g[8:], g[0]
        assert r["reason"] is None


def test_outcome_summary_tests_are_independent(spark):
    recs = split_records(X.pages(spark, [X.page_text()]))
    row = S.outcome_summary(recs).first()
    # g13's player name holds 1-0, so it counts as a white win and as a black win.
    assert row.asDict() == {"games": 14, "white_wins": 6, "black_wins": 5, "draws": 2}
    games = G.games_table(recs)
    assert games.agg(F.sum("black_win_count")).first()[0] == 6


def test_statistics_of_the_fourteen_games(spark):
    stats = S.opening_stats(G.games_table(split_records(X.pages(spark, [X.page_text()]))))
    got = {tuple(r[:5]): r for r in stats.collect()}
    assert len(got) == 9
    sicilian = got[("Sicilian Defense", "B20", "Blitz", "1400-1599", "White=Black")]
    assert sicilian["game_count"] == 3 and sicilian["score"] == 1.5
    assert sicilian["sum_white_elo"] == 4450.0 and sicilian["sum_black_elo"] == 4351.0
    unknown = got[("?", "?", "Blitz", "?", "?")]
    # Unknown ratings add 0 to the sums but 1 to the count.
    assert unknown["game_count"] == 2 and unknown["average_white_elo"] == 750.0
    french = got[("French Defense #2", "C00", "Bullet", "1200-1399", "White+200")]
    assert french["black_win_count"] == 2 and french["average_score"] == pytest.approx(1 / 3)
    for r in got.values():
        assert r["game_count"] == r["white_win_count"] + r["draw_count"] + r["black_win_count"]
        assert r["score"] == r["white_win_count"] + r["draw_count"] / 2


@pytest.mark.parametrize(
    "w,b,band,gap",
    [
        ("1199", "1200", "0-1199", "White=Black"),  # mean 1199.5 is not rounded
        ("1200", "1200", "1200-1399", "White=Black"),
        ("1399", "1399", "1200-1399", "White=Black"),
        ("1400", "1400", "1400-1599", "White=Black"),
        ("1600", "1600", "1600-1799", "White=Black"),
        ("1800", "1800", "1800-1999", "White=Black"),
        ("2000", "2000", "2000-2199", "White=Black"),
        ("2200", "2200", "2200-2399", "White=Black"),
        ("2399", "2400", "2200-2399", "White=Black"),
        ("2400", "2400", "2400+", "White=Black"),
        ("1550", "1451", "1400-1599", "White=Black"),  # gap 99
        ("1550", "1450", "1400-1599", "White+200"),  # gap 100
        ("1450", "1550", "1400-1599", "Black+200"),
        ("1500", "1500", "1400-1599", "White=Black"),
        ("1649", "1350", "1400-1599", "White+200"),  # gap 299
        ("1650", "1350", "1400-1599", "White+400"),  # gap 300
        ("1749", "1250", "1400-1599", "White+400"),  # gap 499
        ("1750", "1250", "1400-1599", "White+500+"),  # gap 500
        ("1250", "1750", "1400-1599", "Black+500+"),
        ("1500.5", "1500", "1400-1599", "White=Black"),
        (" 1500 ", "1500", "1400-1599", "White=Black"),
        ("?", "1500", "?", "?"),
        ("1500", "1500?", "?", "?"),
    ],
)
def test_band_and_gap_boundaries(spark, w, b, band, gap):
    text = X.render("b1", "Rated Blitz game", "ann", "1-0", w, b, "B20", "Sicilian Defense")
    r = classified(spark, [text]).first()
    assert (r["avg_elo_class"], r["rating_diff_class"]) == (band, gap)


def one(spark, text):
    rows = classified(spark, [text]).collect()
    assert len(rows) == 1
    return rows[0]


BASE = ("x1", "Rated Blitz game", "ann", "1-0", "1500", "1500", "B20", "Sicilian Defense")


@pytest.mark.parametrize(
    "change,column,expected",
    [
        (lambda t: t.replace('[White "ann"]', '[White "OpeningLab"]'), "opening", "?"),
        (lambda t: t.replace("example.org/x1", "example.org/ECOx1"), "eco", "?"),
        (lambda t: t.replace('"Sicilian Defense"', '""'), "opening", ""),
        (lambda t: t.replace("\n", "\r\n"), "opening", "Sicilian Defense"),
        (lambda t: t.replace("Rated Blitz game", "Rated Rapid game"), "tempo", "?"),
        (lambda t: t.replace("Rated Blitz game", "Rated UltraBullet game"), "tempo", "UltraBullet"),
    ],
)
def test_irregular_values(spark, change, column, expected):
    assert one(spark, change(X.render(*BASE)))[column] == expected


@pytest.mark.parametrize(
    "change,reason",
    [
        (lambda t: t.replace('[Opening "Sicilian Defense"]\n', ""), "missing_opening"),
        (lambda t: t.replace('[ECO "B20"]\n', ""), "missing_eco"),
        (lambda t: t.replace('[WhiteElo "1500"]', '[WhiteElo ""]'), "bad_white_elo"),
        (lambda t: t.replace('[BlackElo "1500"]', '[BlackElo "-"]'), "bad_black_elo"),
        (lambda t: t.replace('[WhiteElo "1500"]\n', ""), "missing_white_elo"),
        (lambda t: t.replace("]", ")"), "no_bracket"),
    ],
)
def test_malformed_reasons(spark, change, reason):
    r = one(spark, change(X.render(*BASE)))
    assert r["reason"] == reason


def test_event_date_does_not_cut_and_blank_lead_is_dropped(spark):
    text = X.render(*BASE).replace('[Result "1-0"]\n', '[Result "1-0"]\n[EventDate "2017.07.01"]\n')
    recs = split_records(X.pages(spark, ["\n\n" + text + X.render(*BASE)]))
    rows = recs.orderBy("seq").collect()
    assert [r["seq"] for r in rows] == [1, 2]
    assert "[EventDate" in rows[0]["record"]


def test_unknown_rating_text_is_not_malformed(spark):
    r = one(spark, X.render(*BASE).replace('[WhiteElo "1500"]', '[WhiteElo "1500?"]'))
    assert r["reason"] is None and r["white_elo"] == 0.0 and not r["white_known"]


def test_header_fields(spark):
    recs = split_records(X.pages(spark, [X.render(*BASE).replace('[White "ann"]', '[White "Site"]')]))
    r = G.header_fields(recs).first()
    assert r["game_id"] == "x1" and r["white"] == "Site" and r["result_tag"] == "1-0"
    assert r["time_control"] == "300+0" and r["termination"] == "Normal"
    assert r["started_at"].strftime("%Y-%m-%d %H:%M:%S") == "2017-07-15 12:00:00"
