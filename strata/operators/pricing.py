"""Checking the price of a sale against its units and unit price."""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

#: Totals may be this much off, as they are rounded to cents.
TOLERANCE = Fraction(1, 100)


@F.pandas_udf(BooleanType())
def differs(units: pd.Series, unit_price: pd.Series, total: pd.Series) -> pd.Series:
    """Whether a total is off by more than TOLERANCE, exactly, with numbers taken as they are written."""
    written = lambda values: [Fraction(repr(x)) for x in values.tolist()]
    return pd.Series([abs(t - u * p) > TOLERANCE for u, p, t in zip(written(units), written(unit_price), written(total))], dtype=bool)


def mispriced(sales: DataFrame) -> DataFrame:
    """Sales whose total_price is more than a cent off units times unit_price, with that ``expected_total``.

    Sales with a number that is missing, NaN or infinite cannot be compared and are left out. Doubles
    cannot tell a difference of just one cent, so they only find candidates, by a bound on their
    error; the few candidates are then compared exactly.
    """
    finite = " AND ".join(f"abs({c}) < double('infinity')" for c in ("units", "unit_price", "total_price"))
    priced = sales.where(finite).withColumn("expected_total", F.col("units") * F.col("unit_price"))
    error = 1e-15 * (F.abs("total_price") + F.abs("expected_total"))
    candidates = priced.where(F.abs(F.col("total_price") - F.col("expected_total")) > float(TOLERANCE) - error)
    columns = ["sale_id", "sale_date", "store_id", "channel", "product", "units", "unit_price", "total_price", "expected_total"]
    return candidates.where(differs("units", "unit_price", "total_price")).select(*columns)
