"""Lasting changes of a share: cutting a series of days into stretches with a share of their own."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scores that differ by less are equal; rounding makes no cut better than another.
EQUAL = 1e-9


def _log_likelihood(k: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How well a constant share explains k hits in n tries."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(k > 0, k * np.log(k / n), 0) + np.where(k < n, (n - k) * np.log((n - k) / n), 0)


def best_cut(hits: np.ndarray, tries: np.ndarray) -> list[int]:
    """The first day of each stretch, for daily hits and tries.

    The sum of the stretches' log likelihoods, less 2 ln N for each stretch after the first,
    is greatest, N being all tries.  Of equal cuts it is the one with fewest stretches, then
    with the earliest starts.
    """
    days = len(tries)
    k, n = (np.concatenate(([0], np.cumsum(x))) for x in (hits, tries))
    price = 2 * np.log(n[-1])
    best, stretches, following = np.zeros(days + 1), np.zeros(days + 1, np.int64), np.zeros(days, np.int64)
    best[days] = price  # the last stretch has none after it to pay for
    for day in range(days - 1, -1, -1):
        scores = _log_likelihood(k[day + 1:] - k[day], n[day + 1:] - n[day]) - price + best[day + 1:]
        equal = np.flatnonzero(scores >= scores.max() - EQUAL)
        fewest = equal[np.argmin(stretches[day + 1:][equal])]
        best[day], stretches[day], following[day] = scores[fewest], stretches[day + 1 + fewest] + 1, day + 1 + fewest
    starts, day = [], 0
    while day < days:
        starts.append(day)
        day = following[day]
    return starts


def share_shifts(rows: DataFrame, by: str, day: str, hit: str) -> DataFrame:
    """(by, start_day, end_day, n_rows, share_one): stretches of days in which the share of `hit` rows stayed the same.

    Only days with rows count.  Rows are summed up by day first, so a group has at most
    one row for each day, however many rows it holds.
    """
    daily = rows.groupBy(by, day).agg(F.count("*").alias("n"), F.count_if(hit).alias("k"))

    def cut(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(day)
        starts = np.array(best_cut(group["k"].to_numpy(), group["n"].to_numpy()))
        n, k = (np.add.reduceat(group[c].to_numpy(), starts) for c in "nk")
        days, ends = group[day].to_numpy(), np.append(starts[1:], len(group)) - 1
        return pd.DataFrame({by: group[by].iloc[0], "start_day": days[starts], "end_day": days[ends], "n_rows": n, "share_one": k / n})

    return daily.groupBy(by).applyInPandas(cut, f"{by} string, start_day date, end_day date, n_rows bigint, share_one double")
