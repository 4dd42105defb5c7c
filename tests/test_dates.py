import datetime as dt
import re

from pyspark.sql import functions as F

from strata.functions import parse_iso_date, utc_date

SAMPLES = [
    "2024-11-25", "2024-02-29", "2023-02-29", "2024-02-30", "2024-13-01", "2024-00-10", "2024-11-00",
    " 2024-11-26", "2024-12-01 ", "2024-11-5", "2024/11/25", "20241127", "24/11/2024", "2024-11-25T10:15:00",
    "2024-11-2６", "", " ", "N/A", "nope", None, "0001-01-01", "9999-12-31",
]


def expected(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError:
        return None


def test_strict_iso_dates(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "t STRING")
    got = {r["t"]: r["d"] for r in df.select("t", parse_iso_date("t").alias("d")).collect()}
    for s in SAMPLES:
        assert got[s] == expected(s), s


def test_parsed_dates_format_back(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "t STRING").select("t", parse_iso_date("t").alias("d"))
    bad = df.where(F.col("d").isNotNull() & (F.date_format("d", "yyyy-MM-dd") != F.col("t"))).count()
    assert bad == 0


def test_utc_date_ignores_session_zone(spark):
    moment = dt.datetime(2024, 11, 30, 23, 30, tzinfo=dt.timezone.utc)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = spark.createDataFrame([(moment,)], "ts TIMESTAMP").select(utc_date("ts").alias("d")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["d"] == dt.date(2024, 11, 30)


def test_number_text_is_shortest_round_trip(spark):
    from strata.functions import number_text

    values = [0.004, 0.0005, 0.25, 1.0, 2.5, 1234567.0, 0.1, 123.456, -0.75, 0.0, 0.0012345678901234567, -0.00025, 12345678901.25, 2e15, -1e7, 1e-05, 1e16]
    df = spark.createDataFrame([(v,) for v in values], "v DOUBLE")
    got = [r[0] for r in df.select(number_text("v")).collect()]
    plain = [repr(v) for v in values[:-2]]
    assert got[:-2] == plain
    assert float(got[-2]) == 1e-05 and float(got[-1]) == 1e16
