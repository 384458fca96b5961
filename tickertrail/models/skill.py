"""Separate skill from market timing using ridge regression with account and base-day effects.

Given the day effects, each account's optimal skill is a shrunken mean. Substituting it leaves one
linear equation per day, which the conjugate gradient method solves in a few passes over the
accounts. Only vectors with one value per day are collected to the driver.
"""

import json
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    explode,
    from_json,
    lit,
    log1p,
    struct,
    unix_date,
)

from tickertrail.sources.scratch import materialize

RIDGE_PENALTY = 10.0
TOLERANCE = 1e-6
_MAX_ITERATIONS = 500


def estimate_account_skill(
    outcomes: DataFrame, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Estimate each account's ``skill`` from picks with a ``base_day`` and a ``return_20``."""
    accounts = materialize(_aggregate_by_account(outcomes))
    n_picks = col("n_picks")
    days = _compute_day_totals(accounts, penalty)
    if days.empty:
        return accounts.select("screen_name", "n_picks", lit(0.0).alias("skill"))

    mean = days["total"].sum() / days["n"].sum()
    rhs = (
        days["total"] - days["total_by_skill"] - mean * (days["n"] - days["n_by_skill"])
    )
    diagonal = (days["n"] + penalty).to_numpy()

    def sum_day_effects(effects: np.ndarray) -> Column:
        return _sum_over_picks(pd.Series(effects, days.index))

    def matvec(effects: np.ndarray) -> np.ndarray:
        absorbed = accounts.withColumn(
            "absorbed", sum_day_effects(effects) / (n_picks + penalty)
        )
        daily_sums = _sum_by_day(absorbed, absorbed=col("cell.n") * col("absorbed"))
        return diagonal * effects - daily_sums["absorbed"].to_numpy()

    # No eigenvalue is below the penalty, so this residual bound keeps every error within tolerance.
    effects = _solve_conjugate_gradient(
        matvec, rhs.to_numpy(), diagonal, TOLERANCE * penalty
    )
    skill = (col("total") - float(mean) * n_picks - sum_day_effects(effects)) / (
        n_picks + penalty
    )
    return accounts.select("screen_name", "n_picks", skill.alias("skill"))


def _aggregate_by_account(outcomes: DataFrame) -> DataFrame:
    """Count picks and sum log returns per account, with a per-base-day breakdown in ``cells``."""
    cells = (
        outcomes.where(col("return_20").isNotNull())
        .groupBy("screen_name", unix_date("base_day").alias("day"))
        .agg(count("*").alias("n"), F.sum(log1p("return_20")).alias("total"))
    )
    return cells.groupBy("screen_name").agg(
        F.sum("n").alias("n_picks"),
        F.sum("total").alias("total"),
        collect_list(struct("day", "n", "total")).alias("cells"),
    )


def _compute_day_totals(accounts: DataFrame, penalty: float) -> pd.DataFrame:
    """Return daily pick counts and log return sums, and the portions explained by skill alone."""
    weight = col("cell.n") / (col("n_picks") + penalty)
    return _sum_by_day(
        accounts,
        n=col("cell.n"),
        total=col("cell.total"),
        n_by_skill=weight * col("n_picks"),
        total_by_skill=weight * col("total"),
    )


def _sum_by_day(accounts: DataFrame, **exprs: Column) -> pd.DataFrame:
    """Sum ``exprs`` over the exploded ``cell`` rows and collect one row per day, sorted by day."""
    cells = accounts.withColumn("cell", explode("cells"))
    sums = cells.groupBy("cell.day").agg(
        *[F.sum(expr).alias(name) for name, expr in exprs.items()]
    )
    return (
        pd.DataFrame(sums.collect(), columns=sums.columns).set_index("day").sort_index()
    )


def _sum_over_picks(daily_values: pd.Series) -> Column:
    """Look up each pick's base day in ``daily_values`` and sum the values per account."""
    first_day = int(daily_values.index[0])
    last_day = int(daily_values.index[-1])
    dense = daily_values.reindex(range(first_day, last_day + 1), fill_value=0.0)
    values = from_json(lit(json.dumps(dense.tolist())), "ARRAY<DOUBLE>")
    return aggregate(
        "cells",
        lit(0.0),
        lambda acc, cell: acc + cell["n"] * values[cell["day"] - first_day],
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    max_residual: float,
) -> np.ndarray:
    """Solve the positive definite system ``matvec(x) = rhs``, preconditioned by ``diagonal``."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    for _ in range(_MAX_ITERATIONS):
        if np.linalg.norm(residual) <= max_residual:
            return solution
        product = matvec(direction)
        rho = residual @ (residual / diagonal)
        alpha = rho / (direction @ product)
        solution = solution + alpha * direction
        residual = residual - alpha * product
        direction = (
            residual / diagonal + (residual @ (residual / diagonal)) / rho * direction
        )
    raise RuntimeError(f"the skill model did not converge in {_MAX_ITERATIONS} passes")
