"""Breaks in the monthly share of an opening."""

from __future__ import annotations

from gambit.plans.analytics_jobs import trend_breaks


def test_a_jump_after_flat_months_is_a_break_and_noise_is_not(spark):
    def months(opening, shares):
        before = [None, *shares]
        return [
            (f"2017-{m:02}", opening, int(1000 * s), s, b, None if b is None else s - b)
            for m, (s, b) in enumerate(zip(shares, before), 1)
        ]

    rows = months("jump", [0.5] * 7 + [0.99]) + months("noise", [0.30, 0.31, 0.30, 0.30, 0.29, 0.30, 0.31, 0.30])
    rows += months("short", [0.5] * 5 + [0.99])
    shares = spark.createDataFrame(rows, "month string, opening string, games long, share double, previous_share double, change double")
    assert [(r["opening"], r["month"]) for r in trend_breaks(shares).collect()] == [("jump", "2017-08")]
