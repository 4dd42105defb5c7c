"""CSV drop parsing: the field splitter against Python's csv module, and the rejects."""

import csv
import datetime as dt

from pyspark.sql import functions as F

from strata.sources import csv_drops as C

# Made-up drop-file lines for the test, including broken ones.
LINES = [
    "a,b,c",
    ",a",
    "a,,",
    '"x, y",z',
    '"He said ""hi""",2',
    '"open quote, never closed',
    "",
    "  padded  , 7 ",
    '47,2024-10-03,STORE_1,STORE,,"BOLSO, PUNTO ""XL""",1,22.95,22.95',
]


def test_split_matches_csv_module(spark):
    df = spark.createDataFrame([(s,) for s in LINES], "line STRING")
    got = [list(r["f"]) for r in df.select(C.split_fields(F.col("line")).alias("f")).collect()]
    expected = [next(csv.reader([s])) if s else [""] for s in LINES]
    assert got == expected


def test_clean_line_strips_bom_and_carriage_return(spark):
    df = spark.createDataFrame([("﻿sale_id,units\r",)], "line STRING")
    assert df.select(C.clean_line(F.col("line"))).collect()[0][0] == "sale_id,units"


def drop_file(spark):
    # Two drop files made up for the test: a byte-order mark, a repeated header,
    # a blank line, a short line, a padded field, text in a number and an extra field.
    header = "sale_id,sale_date,units,total_price"
    lines = [
        ("f1.csv", 1, "﻿" + header + "\r"),
        ("f1.csv", 2, "1,2024-10-01,2,10.5\r"),
        ("f1.csv", 3, header),
        ("f1.csv", 4, ""),
        ("f1.csv", 5, "2,2024-10-01,1"),
        ("f1.csv", 6, "3, 2024-10-02 , 1 ,"),
        ("f2.csv", 1, "sale_date,sale_id,total_price,units,promo_code"),
        ("f2.csv", 2, "2024-10-03,4,5.0,2 uds,BF24"),
        ("f2.csv", 3, "2024-10-03,5,5.0,1,BF24,extra"),
    ]
    return C.parsed_lines(spark.createDataFrame(lines, "file_name STRING, line_no INT, line STRING"))


def test_malformed_and_conflicts(spark):
    parsed = drop_file(spark)
    bad = {(r["file_name"], r["line_no"]): (r["field_count"], r["expected_count"]) for r in C.malformed_lines(parsed).collect()}
    assert bad == {("f1.csv", 5): (3, 4), ("f2.csv", 3): (6, 5)}
    conflicts = C.type_conflicts(C.well_formed(parsed)).collect()
    assert [(r["file_name"], r["column_name"], r["bad_count"], r["first_bad_line"]) for r in conflicts] == [
        ("f2.csv", "units", 1, 2)
    ]


def test_bronze_rows_map_by_header(spark):
    parsed = drop_file(spark)
    good = C.well_formed(parsed)
    rows = C.bronze_rows(good, C.type_conflicts(good), F.lit(dt.datetime(2025, 1, 15, 6, tzinfo=dt.timezone.utc)))
    got = {r["line_no"]: r for r in rows.collect()}
    assert sorted(got) == [2, 6]
    assert got[2]["units"] == 2.0 and got[2]["total_price"] == 10.5 and got[2]["promo_code"] is None
    assert got[6]["sale_date"] == " 2024-10-02 " and got[6]["units"] == 1.0 and got[6]["total_price"] is None


def test_infer_types(spark):
    parsed = drop_file(spark)
    types = {(r["file_name"], r["column_name"]): r["data_type"] for r in C.infer_types(parsed).collect()}
    assert types[("f1.csv", "sale_id")] == "int"
    assert types[("f1.csv", "units")] == "int"
    assert types[("f1.csv", "total_price")] == "double"
    assert types[("f1.csv", "sale_date")] == "string"
    assert types[("f2.csv", "units")] == "string"
    assert types[("f2.csv", "sale_date")] == "date"


def test_merged_schema_appends_new_columns(spark):
    parsed = drop_file(spark)
    merged = {r["column_name"]: (r["position"], r["file_count"], r["data_type"])
              for r in C.merged_schema(parsed, spark.createDataFrame([], "file_name STRING")).collect()}
    assert merged["sale_id"] == (1, 2, "bigint")
    assert merged["promo_code"] == (5, 1, "string")
    assert sorted(p for p, _, _ in merged.values()) == [1, 2, 3, 4, 5]


def test_long_and_odd_quoted_fields(spark):
    # Lines made up for this test.
    long, doubled = "x," * 50_000, '""' * 20_000
    lines = [f'a,"{long}",b', f'"{doubled}",1', 'a,"line\u2028break\u0085and\rreturn",b', '"ab"x,"open, to the end']
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i INT, line STRING")
    got = [r[0] for r in df.orderBy("i").select(C.split_fields(F.col("line"))).collect()]
    assert got == [["a", long, "b"], ['"' * 20_000, "1"], ["a", "line\u2028break\u0085and\rreturn", "b"], ["abx", "open, to the end"]]
