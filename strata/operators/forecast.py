"""Forecasts of daily store revenue, a week ahead.

A store's level is smoothed exponentially; how fast it forgets is fitted to the store's own past.
Days of the week get a factor each, drawn towards one where a store has sold too little to tell.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days forecast at once, forecasts tested, and days before a forecast that it learns from.
HORIZON, WEEKS, MEMORY = 7, 4, 84
#: Daily weights tried for new revenue; 0 keeps the mean of the last 28 days.
RATES = (0.0, 0.02, 0.05, 0.1, 0.2)
#: Days of average sales added to each weekday before its factor is taken.
PRIOR_DAYS = 8.0


def _levels(sales: np.ndarray, rate: float) -> np.ndarray:
    """The level known before each day, and after the last: what a forecast made then would use."""
    sums = np.concatenate([[0.0], np.cumsum(sales)])
    days = np.arange(len(sales) + 1)
    start = np.maximum(days - 28, 0)
    level = (sums[days] - sums[start]) / np.maximum(days - start, 1)
    if rate:
        for i in range(29, len(level)):
            level[i] = level[i - 1] + rate * (sales[i - 1] - level[i - 1])
    return level


def forecast_week(sales: np.ndarray) -> np.ndarray:
    """The next seven days after ``sales``, a store's revenue of each of the last MEMORY days."""
    mean = sales.mean()
    if not mean > 0:
        return np.full(HORIZON, max(mean, 0.0))
    weekday = np.arange(len(sales)) % 7
    factor = (np.bincount(weekday, sales, 7) / mean + PRIOR_DAYS) / (np.bincount(weekday, minlength=7) + PRIOR_DAYS)
    even = sales / np.maximum(factor, 0.1)[weekday]
    # The error of forecasts made a week before, over the second half of the memory.
    tested = np.arange(len(sales) // 2, len(sales))
    errors = [np.square(even[tested] - _levels(even, rate)[tested - HORIZON + 1]).sum() for rate in RATES]
    level = _levels(even, RATES[int(np.argmin(errors))])[-1]
    return level * factor[(len(sales) + np.arange(HORIZON)) % 7]


def weekly_forecasts(gold: DataFrame) -> DataFrame:
    """Forecasts for the last four weeks of ``gold``, each from the days before its week alone, with actual revenue.

    Rows of gold without store, date or revenue are left out; a store's other days without a row
    count as zero. A store appears in weeks that it had sold something before. One group holds a
    store's daily sums, at most one row for each day of the calendar.
    """
    daily = gold.where("store_id IS NOT NULL AND sale_date IS NOT NULL AND revenue IS NOT NULL")
    daily = daily.groupBy("store_id", "sale_date").agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    last = daily.agg(F.max("sale_date")).collect()[0][0]
    schema = "store_id string, sale_date date, week_start date, actual_revenue decimal(38,2), predicted_revenue double"

    def forecasts(store: pd.DataFrame) -> pd.DataFrame:
        sold = dict(zip(store["sale_date"], store["revenue"]))
        rows = []
        for week in range(WEEKS, 0, -1):
            start = last - timedelta(days=HORIZON * week - 1)
            if min(sold) >= start:
                continue
            known = [float(sold.get(start - timedelta(days=back), 0)) for back in range(MEMORY, 0, -1)]
            for ahead, predicted in enumerate(forecast_week(np.array(known))):
                day = start + timedelta(days=ahead)
                rows.append((store["store_id"].iloc[0], day, start, sold.get(day, 0), float(predicted)))
        return pd.DataFrame(rows, columns=["store_id", "sale_date", "week_start", "actual_revenue", "predicted_revenue"])

    return daily.groupBy("store_id").applyInPandas(forecasts, schema)
