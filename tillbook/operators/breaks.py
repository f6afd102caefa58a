"""Days on which a store's turnover moved to a new level."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from math import sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import as_date
from tillbook.operators.sales import store_daily_sales

#: The largest deviation of a cumulative sum that chance explains in 19 of 20 series.
LIMIT = 1.358


def change_points(values: list[int], limit: float = LIMIT) -> list[int]:
    """Places at which the mean of ``values`` (whole numbers) changes, by splitting at
    the largest deviation of the cumulative sum as long as one is significant.

    Sums are exact, so equal deviations are told from near ones."""
    found, stretches = [], [(0, len(values))]
    while stretches:
        start, end = stretches.pop()
        own, n = values[start:end], end - start
        total = sum(own)
        spread = n * sum(v * v for v in own) - total * total
        if not spread:
            continue
        # n times the difference between each partial sum and its share of the total.
        sums = np.cumsum(np.array(own, object))
        far = np.abs(n * sums - total * np.arange(1, n + 1).astype(object))
        k = int(np.argmax(far)) + 1
        if far[k - 1] / sqrt(spread) / sqrt(n) > limit:
            found.append(start + k)
            stretches += [(start, start + k), (start + k, end)]
    return sorted(found)


def _mean(cents: list[int]) -> Decimal:
    """Mean of amounts in cents, rounded half away from zero to two places."""
    total, n = sum(cents), len(cents)
    size = (2 * abs(total) + n) // (2 * n)
    return Decimal(size if total >= 0 else -size).scaleb(-2)


def turnover_breaks(items: DataFrame, heads: DataFrame, stores: DataFrame, start, end) -> DataFrame:
    """Changes in the level of each known store's daily turnover, with the level on
    either side. A task sees one number per day of a store, however many lines it has."""
    lo, hi = as_date(start), as_date(end)
    length = (hi - lo).days + 1
    known = stores.select("plant").distinct()
    daily = (store_daily_sales(items, heads, start, end).join(known, "plant", "left_semi")
             .select("plant", F.datediff("calday", F.lit(lo)).alias("day"),
                     (F.coalesce("turnover", F.lit(0)) * 100).cast("long").alias("cents")))

    def breaks(store: pd.DataFrame) -> pd.DataFrame:
        values = [0] * length
        for day, cents in zip(store["day"].tolist(), store["cents"].tolist(), strict=True):
            values[day] = cents
        at = [0, *change_points(values), length]
        means = [_mean(values[a:b]) for a, b in zip(at, at[1:], strict=False)]
        rows = [(store["plant"].iat[0], lo + dt.timedelta(days=day), before, after)
                for day, before, after in zip(at[1:-1], means, means[1:], strict=False)]
        return pd.DataFrame(rows, columns=["plant", "break_date", "turnover_before", "turnover_after"])

    return daily.groupBy("plant").applyInPandas(
        breaks, "plant string, break_date date, turnover_before decimal(17,2), turnover_after decimal(17,2)")
