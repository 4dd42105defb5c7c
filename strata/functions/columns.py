"""Built-in column expressions; everything here stays inside whole-stage codegen."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from strata.session import stored

# Text of exactly four, two and two ASCII digits joined by hyphens.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MICROS_PER_DAY = 86_400_000_000
# Most keys that every executor gets a copy of. Ten million take a few hundred MB.
FEW_KEYS = 10_000_000
# Keys that one task counts, so that its memory does not grow with the table.
KEYS_PER_TASK = 1_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: str | Column) -> Column:
    """Strict ``yyyy-MM-dd`` parse: a real calendar day or NULL.

    Padded, one-digit, slash, compact, full-width and timestamped forms give NULL,
    and the result always formats back to the original text.
    """
    text = _col(c)
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(
        text.rlike(ISO_DATE_PATTERN) & (F.date_format(parsed, "yyyy-MM-dd") == text), parsed
    )


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(c)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_timestamp(text: str) -> Column:
    """A timestamp literal read as UTC, e.g. ``2024-12-01 00:00:00``."""
    moment = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    micros = int(moment.timestamp()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))


def cents(c: str | Column) -> Column:
    """Money as exact cents: the value rounded half-up to two decimals.

    NaN and infinities give NULL, so sums skip them.
    """
    return _col(c).try_cast(DecimalType(28, 2))


def customer_key(c: str | Column = "customer_id") -> Column:
    """Customer id with surrounding blanks removed and letters upper-cased."""
    return F.upper(F.trim(_col(c)))


def first_by_order(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per key in the given order.

    Planned as a rank-one window. The rows are dealt out by key before they are
    sorted: sorted first, each file would have to fit in the memory of one task.
    A group limit then passes on one row of a hot key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.repartition(*keys).withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def first_of_repeated(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """:func:`first_by_order` for a stored table in which most values of the first key occur once.

    Such rows are the first of their key anyway and stay where they are. Only the others are dealt out
    and sorted, so that hardly more than the first key itself is shuffled. The values that occur more
    often are counted and stored at once; if they are too many to be copied to every executor, all rows are dealt out.
    """
    key = keys[0]
    present = df.where(F.col(key).isNotNull()).select(key)
    # Dealt out before they are counted: hardly any keys would combine, and a large file's would fill a task.
    dealt = present.repartition(present.count() // KEYS_PER_TASK + 1, key)
    counts = dealt.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    repeated, few = broadcast_if_few(stored(counts.where(F.col("_n") > 1).select(key), "repeated-keys"))
    if not few:
        return first_by_order(df, keys, order)
    alone = df.where(F.col(key).isNotNull()).join(repeated, key, "left_anti")
    others = df.join(repeated, key, "left_semi").unionByName(df.where(F.col(key).isNull()))
    return alone.unionByName(first_by_order(others, keys, order)).select(*df.columns)


def broadcast_if_few(keys: DataFrame) -> tuple[DataFrame, bool]:
    """The keys, to be copied to every executor if their count allows, and whether it does.

    A large table that is joined with few keys then stays where it is.
    """
    few = keys.count() <= FEW_KEYS
    return (F.broadcast(keys) if few else keys), few


def number_text(c: str | Column) -> Column:
    """A double as its round-trip text: plain notation for magnitudes in
    [1e-4, 1e16) (``0.0005``, ``2.0``), Spark's exponent form outside it.

    Spark's own text keeps every digit; only the place of its point is moved.
    """
    text = _col(c).cast("string")
    exponent = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int")
    digits = F.regexp_replace(F.regexp_replace(text, r"E.*$|[-.]", ""), r"(?<=.)0$", "")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    filled = F.rpad(digits, F.greatest(exponent + 2, F.length(digits)), "0")
    large = F.concat(sign, F.substring(filled, F.lit(1), exponent + 1), F.lit("."), F.substring(filled, exponent + 2, F.length(filled)))
    small = F.concat(sign, F.lit("0.000"), digits)
    return F.when(_col(c) == 0, "0.0").when(exponent.between(0, 15), large).when(exponent == -4, small).otherwise(text)
