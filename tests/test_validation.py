"""The archive validation summary alerts on, or fails for, a high malformed share."""

from __future__ import annotations

import logging
import os

import pytest

from gambit.plans import analytics_jobs as AJ
from tests import fixtures as X


def test_malformed_share_alerts_and_can_fail(spark, scratch_dir, caplog):
    # Made-up archive: one good game and one whose BlackElo is "-" (malformed).
    text = X.render(*X.GAMES[0][:8]) + X.render("m1", "Rated Blitz game", "ann", "1-0", "1500", "-", "A00", "Any")
    folder = X.write_tables(spark, os.path.join(scratch_dir, "tables"), pgn_pages=X.pages(spark, [text]))
    with caplog.at_level(logging.WARNING, logger="gambit.plans.analytics_jobs"):
        row = AJ.archive_validation_summary(spark, folder).first()
    assert (row["records"], row["malformed"], row["distinct_games"]) == (2, 1, 2)
    assert "malformed" in caplog.text
    with pytest.raises(ValueError, match="malformed"):
        AJ.archive_validation_summary(spark, folder, max_malformed_share=0.25, fail=True)
    assert AJ.archive_validation_summary(spark, folder, max_malformed_share=0.6, fail=True).count() == 1
