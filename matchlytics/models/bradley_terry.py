"""The numerical step of the Bradley-Terry model, run inside a task on one position's win table."""

from collections.abc import Callable

import numpy as np
import pandas as pd

TOLERANCE = 1e-4
MAX_ITERATIONS = 1_000


def fit_position(results: pd.DataFrame) -> pd.DataFrame:
    """Each champion's duels, wins and strength, from the ``wins`` of each ``winner`` over each ``loser``."""
    champions, index = np.unique(
        results[["winner", "loser"]].to_numpy(), return_inverse=True
    )
    winners, losers = index.reshape(-1, 2).T
    wins = results["wins"].to_numpy()
    won, lost = (
        np.bincount(side, wins, len(champions)).astype(np.int64)
        for side in (winners, losers)
    )
    return pd.DataFrame(
        {
            "teamPosition": results["teamPosition"].iloc[0],
            "championId": champions,
            "duels": won + lost,
            "wins": won,
            "strength": fit_strengths(winners, losers, wins),
        }
    )


def fit_strengths(
    winners: np.ndarray, losers: np.ndarray, wins: np.ndarray
) -> np.ndarray:
    """The most likely strengths, given one extra win and loss for everyone against a strength of 1.

    Newton's method on the logarithms takes a dozen steps however many duels there are, whereas the usual
    fixed-point iteration slows down as the duels outweigh the two extra games.
    """
    skill = np.zeros(max(winners.max(), losers.max()) + 1)
    for _ in range(MAX_ITERATIONS):
        step = _newton_step(skill, winners, losers, wins)
        reach = 2 * np.abs(step).max()
        if reach < TOLERANCE:
            return np.exp(skill + step)
        # The curvature changes by at most a factor exp(reach) along the step, so this length always gains.
        skill += step * np.log1p(reach) / reach
    raise ArithmeticError("the strengths did not converge")


def _newton_step(
    skill: np.ndarray, winners: np.ndarray, losers: np.ndarray, wins: np.ndarray
) -> np.ndarray:
    """Only the pairs that have met are touched, so no matrix of all champions is ever built."""

    def per_champion(amounts: np.ndarray, sign_for_loser: int = -1) -> np.ndarray:
        return np.bincount(winners, amounts, len(skill)) + sign_for_loser * np.bincount(
            losers, amounts, len(skill)
        )

    lead = skill[winners] - skill[losers]
    surprise = wins * _sigmoid(-lead)
    coupling = surprise * _sigmoid(lead)
    anchor = 2 * _sigmoid(skill) * _sigmoid(-skill)
    return _solve_conjugate_gradient(
        lambda change: per_champion(coupling * (change[winners] - change[losers]))
        + anchor * change,
        diagonal=per_champion(coupling, sign_for_loser=1) + anchor,
        target=per_champion(surprise) + 1 - 2 * _sigmoid(skill),
    )


def _solve_conjugate_gradient(
    multiply: Callable[[np.ndarray], np.ndarray],
    diagonal: np.ndarray,
    target: np.ndarray,
) -> np.ndarray:
    """Solve ``multiply(x) = target`` for a positive definite matrix with the given diagonal."""
    solution = np.zeros_like(target)
    residual = target.copy()
    direction = residual / diagonal
    energy = residual @ direction
    negligible = energy * 1e-24
    for _ in range(MAX_ITERATIONS + len(target)):
        if energy <= negligible:
            break
        image = multiply(direction)
        length = energy / (direction @ image)
        solution += length * direction
        residual -= length * image
        previous = energy
        energy = residual @ (residual / diagonal)
        direction = residual / diagonal + energy / previous * direction
    return solution


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
