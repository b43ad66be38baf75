"""How much accuracy figures can be trusted: intervals, fair rankings and lasting changes.

Each job first counts grades natively, per day or per locality.  What is left
grows with the calendar or with the number of different counts, not with the
scored pairs, and small numeric routines work on it in tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillcast.operators.reports import GRADES, grade_counts
from skillcast.operators.scoring import MEASURES

DRAWS = 10_000
DRAWS_AT_ONCE = 500
TAIL = 0.025
PENALTY = 3.0
HIT = 3


def _by_measure(counts: DataFrame, *keys: str) -> DataFrame:
    """Counts of grades 1, 2 and 3, a row for each key and measure that has any."""
    entries = [
        F.struct(F.lit(name).alias("measure"), *(F.col(f"{name}__{g}").alias(f"grade_{g}") for g in GRADES))
        for name, *_ in MEASURES
    ]
    rows = counts.select(*keys, F.inline(F.array(*entries)))
    return rows.filter(" + ".join(f"grade_{g}" for g in GRADES) + " > 0")


def share_bounds(counts: np.ndarray, draws: int = DRAWS, tail: float = TAIL, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of each column's share in the total, when the rows (days) are drawn anew with replacement."""
    rng = np.random.default_rng(seed)
    days, shares = len(counts), []
    for start in range(0, draws, DRAWS_AT_ONCE):
        times = rng.multinomial(days, np.full(days, 1 / days), size=min(DRAWS_AT_ONCE, draws - start))
        drawn = times @ counts
        shares.append(drawn / drawn.sum(axis=1, keepdims=True))
    low, high = np.quantile(np.concatenate(shares), [tail, 1 - tail], axis=0)
    return low, high


def grade_share_intervals(scored: DataFrame) -> DataFrame:
    """Grade shares per lead day and measure, with 95 % intervals.

    One day's weather touches all localities at once, so whole days are drawn
    anew (with replacement, as many as there are), each with all its grades.
    """
    daily = _by_measure(grade_counts(scored, ["lead_day", "day"]), "lead_day", "day")

    def bounds(group: pd.DataFrame) -> pd.DataFrame:
        counts = group.sort_values("day")[[f"grade_{g}" for g in GRADES]].to_numpy(np.int64)
        low, high = share_bounds(counts)
        totals = counts.sum(axis=0)
        rows = pd.DataFrame({"grade": GRADES, "fraction": totals / totals.sum(), "low": low, "high": high})
        rows.insert(0, "days", len(group))
        rows.insert(0, "measure", group["measure"].iloc[0])
        rows.insert(0, "lead_day", group["lead_day"].iloc[0])
        return rows[totals > 0]

    schema = "lead_day int, measure string, days bigint, grade int, fraction double, low double, high double"
    found = daily.groupBy("lead_day", "measure").applyInPandas(bounds, schema)
    return found.select("lead_day", "measure", "grade", "days", "fraction", "low", "high")


def beta_prior(graded: np.ndarray, hits: np.ndarray, weight: np.ndarray) -> tuple[float, float] | None:
    """The Beta(a, b) distribution of true hit shares that makes the counts likeliest.

    None if the shares differ no more than luck explains, so that the
    likelihood grows with a + b without end.
    """
    # log likelihood = sum of log(a + k) over hits, log(b + k) over misses, less log(a + b + k) over all graded.
    above = lambda n: np.bincount(n, weight)[::-1].cumsum()[::-1][1:]
    won, lost, all_ = above(hits), above(graded - hits), above(graded)
    p = won.sum() / all_.sum()
    steps = lambda tail: (np.arange(len(tail)) * tail).sum()
    spread = (steps(won) / p if p else 0) + (steps(lost) / (1 - p) if p < 1 else 0) - steps(all_)
    if spread <= 1e-9 * max(1.0, steps(all_)):
        return None
    k = [np.arange(len(tail)) for tail in (won, lost, all_)]

    def likelihood(x: np.ndarray) -> float:
        a, b = np.exp(x)
        return (won * np.log(a + k[0])).sum() + (lost * np.log(b + k[1])).sum() - (all_ * np.log(a + b + k[2])).sum()

    x = np.log(np.array([p, 1 - p]) * max(1.0, steps(all_) / spread))
    best, damping = likelihood(x), 1e-3
    for _ in range(500):
        a, b = np.exp(x)
        both, bent = (all_ / (a + b + k[2])).sum(), (all_ / (a + b + k[2]) ** 2).sum()
        slope = np.array([(won / (a + k[0])).sum() - both, (lost / (b + k[1])).sum() - both])
        curve = np.full((2, 2), bent) - np.diag([(won / (a + k[0]) ** 2).sum(), (lost / (b + k[1]) ** 2).sum()])
        scale = np.array([a, b])
        slope, curve = slope * scale, curve * np.outer(scale, scale) + np.diag(slope * scale)
        if np.abs(slope).max() < 1e-10 * max(1.0, all_.sum()):
            break
        values, vectors = np.linalg.eigh(-curve)
        step = vectors @ ((vectors.T @ slope) / (np.abs(values) + damping * np.abs(values).max()))
        trial = np.clip(x + np.clip(step, -2, 2), -30, 30)
        if (found := likelihood(trial)) >= best:
            done = np.abs(trial - x).max() < 1e-13
            x, best, damping = trial, found, damping / 10
            if done:
                break
        elif damping > 1e12:
            break
        else:
            damping = damping * 10 + 1e-12
    return float(np.exp(x[0])), float(np.exp(x[1]))


def locality_ranking(scored: DataFrame, lead_day: int = 1) -> DataFrame:
    """Localities ranked per measure by hit share, each drawn towards the common share as far as luck may reach.

    The localities' true shares are taken to follow one Beta distribution per
    measure, fitted to all their counts.  Few graded forecasts then put no
    locality first or last.
    """
    of_lead = scored.filter(F.col("lead_day") == lead_day)
    counts = _by_measure(grade_counts(of_lead, ["locality"]), "locality").select(
        "measure", "locality", sum((F.col(f"grade_{g}") for g in GRADES), F.lit(0)).alias("graded"), F.col(f"grade_{HIT}").alias("hits")
    )
    equal = counts.groupBy("measure", "graded", "hits").agg(F.count("*").alias("n"))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        graded, hits, n = (group[c].to_numpy(np.int64) for c in ("graded", "hits", "n"))
        found = beta_prior(graded, hits, n)
        share = float((hits * n).sum() / (graded * n).sum())
        return pd.DataFrame({"measure": group["measure"].iloc[:1], "a": found and found[0], "b": found and found[1], "share": share})

    priors = equal.groupBy("measure").applyInPandas(fit, "measure string, a double, b double, share double")
    accuracy = F.coalesce((F.col("hits") + F.col("a")) / (F.col("graded") + F.col("a") + F.col("b")), "share")
    ranked = counts.join(F.broadcast(priors), "measure").withColumn("accuracy", accuracy)  # five rows
    rank = F.row_number().over(Window.partitionBy("measure").orderBy(F.desc("accuracy"), "locality"))
    return ranked.select("measure", "locality", "graded", "hits", "accuracy", rank.alias("rank"))


def change_points(values: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """Where runs with a mean of their own begin, by the least sum of squares plus a price for each cut.

    The price is ``penalty`` times the noise variance (half the mean squared
    difference of neighbours) times log n.  The search is exact; starts that can
    never win again are dropped on the way.  Among equal costs the fewest cuts
    win, then the earliest.
    """
    n = len(values)
    if n < 2 or not np.diff(values).any():
        return [0]
    price = penalty * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    centred = values - values.mean()
    total, squares = (np.append(0.0, np.cumsum(v)) for v in (centred, centred * centred))
    same = 1e-9 * squares[-1]
    cost, cuts, last = np.full(n + 1, -price), np.full(n + 1, -1), np.zeros(n + 1, dtype=int)
    starts = np.array([0])
    for end in range(1, n + 1):
        fit = squares[end] - squares[starts] - (total[end] - total[starts]) ** 2 / (end - starts)
        found = cost[starts] + fit + price
        near = starts[found <= found.min() + same]
        best = near[np.lexsort((near, cuts[near]))[0]]
        cost[end], cuts[end], last[end] = found[starts == best][0], cuts[best] + 1, best
        starts = np.append(starts[found - price <= cost[end] + same], end)
    begins = [int(last[n])]
    while begins[-1] > 0:
        begins.append(int(last[begins[-1]]))
    return begins[::-1]


def forecast_quality_shifts(daily: DataFrame) -> DataFrame:
    """Runs of days with steady forecast quality, per horizon and measure, from daily mean grades."""

    def runs(group: pd.DataFrame) -> pd.DataFrame:
        days = group.sort_values("day", ignore_index=True)
        begins = change_points(days["mean_grade"].to_numpy(float))
        ends = [*begins[1:], len(days)]
        means = [days["mean_grade"].iloc[b:e].mean() for b, e in zip(begins, ends)]
        out = pd.DataFrame({"first_day": days["day"].iloc[begins].to_numpy(), "last_day": days["day"].iloc[[e - 1 for e in ends]].to_numpy()})
        out = out.assign(days=[e - b for b, e in zip(begins, ends)], mean_grade=means)
        out["change"] = [None, *np.diff(means)]
        return out.assign(horizon=days["horizon"].iloc[0], measure=days["measure"].iloc[0])

    columns = ["horizon", "measure", "first_day", "last_day", "days", "mean_grade", "change"]
    schema = "horizon string, measure string, first_day date, last_day date, days bigint, mean_grade double, change double"
    known = daily.filter("mean_grade IS NOT NULL").select("horizon", "measure", "day", "mean_grade")
    return known.groupBy("horizon", "measure").applyInPandas(lambda g: runs(g)[columns], schema)
