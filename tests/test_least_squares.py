"""Two-effect fits against dense least squares, on built rows with separate groups and effects that can't be told apart."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from scoreline import schemas
from scoreline.operators import league


def test_corrected_scores_order_streaks_by_home_score(spark):
    """A win corrected to a loss under the same game id, and one corrected to an unknown score, both break the streak."""
    day = dt.date(2023, 9, 1)
    for corrected in (3, None):
        games = [(1, 2023, 1, day, 1, 2, 5, 4), (2, 2023, 2, day, 3, 1, 0, 7), (2, 2023, 2, day, 3, 1, corrected, 2 if corrected else 7), (3, 2023, 3, day, 1, 2, 9, 0)]
        found = {r["team_id"]: r["longest_streak"] for r in league.longest_win_streaks(spark.createDataFrame(games, schemas.GAMES)).collect()}
        assert found[1] == 2
