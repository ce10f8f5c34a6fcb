"""Brute-force reference results shared by the job tests."""

from __future__ import annotations

import pandas as pd
import pytest

from tests.support import brute_force


@pytest.fixture(scope="session")
def sales(market_dir) -> pd.DataFrame:
    return brute_force.prepare_priced_sales(brute_force.read(market_dir, "home_sales"))


@pytest.fixture(scope="session")
def ladder(market_dir) -> dict[str, brute_force.Spec]:
    return brute_force.ladder(market_dir)


@pytest.fixture(scope="session")
def board(sales, ladder) -> brute_force.ReferenceLeaderboard:
    return brute_force.leaderboard(sales, ladder)


@pytest.fixture(scope="session")
def full_fit(sales, ladder) -> brute_force.ReferenceModel:
    return brute_force.ReferenceModel(sales, ladder["M5"])


@pytest.fixture(scope="session")
def final_fit(sales, ladder, board) -> brute_force.ReferenceModel:
    return brute_force.ReferenceModel(
        sales, ladder.get(board.selected, brute_force.Spec())
    )


@pytest.fixture(scope="session")
def final_mae(board) -> float:
    return board.scores[board.selected][0]
