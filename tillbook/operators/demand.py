"""Demand forecast per store and product.

Most pairs of a store and a product sell a few units a month, so their own
history says little.  The forecast takes the product's units of the last four
weeks over all stores, gives each store its share of all units, and corrects
that a little towards what the pair itself sold.  Single lines with enormous
quantities are cut to a usual large line first, as they do not repeat.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import as_date, in_period
from tillbook.operators.sales import lines_with_store
from tillbook.session import cut_lineage

#: Days ahead, and days of history that set the level.
HORIZON = 28
#: Weight of the pair's own units.
OWN = 0.2
#: Share of lines whose quantity counts in full.
USUAL = 0.999


def _sold(items: DataFrame, heads: DataFrame, start, end) -> DataFrame:
    lines = lines_with_store(items, heads, start, end)
    return lines.where(F.col("plant").isNotNull() & F.col("material").isNotNull())


def demand_forecast(items: DataFrame, heads: DataFrame, start, end) -> DataFrame:
    """``plant, material, expected_units``: units expected in the ``HORIZON``
    days after ``end``, for every pair that sold anything in the period. Where
    nothing was sold in the last days before ``end``, 0 is expected."""
    last = as_date(end)
    sold = _sold(items, heads, start, end).where(F.col("qty") > 0)
    recent = F.col("calday") > F.lit(last - dt.timedelta(days=HORIZON))
    most = sold.agg(F.percentile_approx("qty", USUAL)).first()[0]
    units = F.when(recent, F.least("qty", F.lit(most))).otherwise(0)
    pairs = cut_lineage(sold.groupBy("plant", "material").agg(F.sum(units).alias("own")))
    by_store = pairs.groupBy("plant").agg(F.sum("own").alias("of_store"))
    by_product = pairs.groupBy("material").agg(F.sum("own").alias("of_product"))
    total = pairs.agg(F.sum("own")).first()[0] or 1
    shared = F.col("of_product") * F.col("of_store") / F.lit(float(total))
    return (pairs.join(by_store, "plant").join(by_product, "material")
            .select("plant", "material", (F.col("own") * OWN + shared * (1 - OWN)).alias("expected_units")))


def forecast_errors(items: DataFrame, heads: DataFrame, start, end) -> DataFrame:
    """How the forecast does on the last ``HORIZON`` days of the period when
    fitted without them: ``pairs, forecast_mse, mean_mse``, the latter for
    ``HORIZON`` times each pair's mean daily units."""
    first, last = as_date(start), as_date(end)
    cut = last - dt.timedelta(days=HORIZON)
    days = (cut - first).days + 1
    past = in_period(F.col("calday"), first, cut)
    units = _sold(items, heads, first, last).groupBy("plant", "material").agg(
        F.coalesce(F.sum(F.when(past, F.col("qty"))), F.lit(0)).alias("before"),
        F.coalesce(F.sum(F.when(~past, F.col("qty"))), F.lit(0)).alias("after"))

    def mse(forecast):
        return F.avg(F.pow(F.col("after") - forecast, F.lit(2)))

    return (demand_forecast(items, heads, first, cut).join(units, ["plant", "material"])
            .agg(F.count(F.lit(1)).alias("pairs"), mse(F.col("expected_units")).alias("forecast_mse"),
                 mse(F.col("before") * HORIZON / F.lit(days)).alias("mean_mse")))
