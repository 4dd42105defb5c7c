"""The CSV drop jobs against a plain-Python parse of the same lines with the csv module."""

import csv
import datetime as dt
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import frames
from strata.plans import csv_jobs

NUMERIC = {"sale_id", "units", "unit_price", "total_price"}
BRONZE = ["sale_id", "sale_date", "store_id", "channel", "customer_id", "product", "units", "unit_price",
          "total_price", "promo_code"]


def clean(line):
    if line.startswith("﻿"):
        line = line[1:]
    return line[:-1] if line.endswith("\r") else line


def fields(text):
    return next(csv.reader([text])) if text else [""]


def is_int(v, bits=64):
    t = v.strip(" ")
    return bool(re.fullmatch(r"[+-]?[0-9]+", t)) and -(2 ** (bits - 1)) <= int(t) < 2 ** (bits - 1)


def is_dec(v):
    return bool(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", v.strip(" ")))


@pytest.fixture(scope="module", params=["sf0.001", "sf0.1"])
def drops_dir(request, data_root):
    # sf0.1 holds files with text in numeric columns, which the smallest tables lack.
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def parsed(drops_dir):
    lines = pq.read_table(f"{drops_dir}/sale_file_lines.parquet").to_pylist()
    files = defaultdict(dict)
    for r in lines:
        files[r["file_name"]][r["line_no"]] = r["line"]
    out = {}
    for name, by_no in files.items():
        header_text = clean(by_no[1])
        header = fields(header_text)
        data, malformed = [], []
        for no in sorted(by_no):
            text = clean(by_no[no])
            if no == 1 or text == "" or text == header_text:
                continue
            f = fields(text)
            if len(f) != len(header):
                malformed.append((name, no, by_no[no], len(f), len(header)))
            else:
                data.append((no, dict(zip(header, f)), f))
        out[name] = (header, data, malformed)
    return out


def conflicts(parsed):
    rows = []
    for name, (header, data, _) in parsed.items():
        for col in NUMERIC & set(header):
            bad = [no for no, rec, _ in data if rec[col] != "" and not (is_int(rec[col]) if col == "sale_id" else is_dec(rec[col]))]
            if bad:
                rows.append((name, col, len(bad), min(bad)))
    return rows


def test_malformed_lines(spark, drops_dir, parsed):
    expected = [m for _, _, ms in parsed.values() for m in ms]
    assert frames.diff(expected, frames.spark_rows(csv_jobs.csv_malformed_lines(spark, drops_dir))) == ""


def test_type_conflicts(spark, drops_dir, parsed):
    assert frames.diff(conflicts(parsed), frames.spark_rows(csv_jobs.csv_type_conflict_files(spark, drops_dir))) == ""


def test_bronze_rows(spark, drops_dir, parsed):
    rejected = {c[0] for c in conflicts(parsed)}
    at = dt.datetime(2025, 1, 15, 6, 0)
    expected = []
    for name, (header, data, _) in parsed.items():
        if name in rejected:
            continue
        for no, rec, _ in data:
            row = [name, no]
            for col in BRONZE:
                v = rec.get(col)
                v = None if v in (None, "") else v
                if v is not None and col == "sale_id":
                    v = int(v.strip(" "))
                elif v is not None and col in NUMERIC:
                    v = float(v.strip(" "))
                row.append(v)
            expected.append((*row, at))
    got = frames.spark_rows(csv_jobs.bronze_ingest_csv_drops(spark, drops_dir))
    assert frames.diff(expected, got) == ""


def infer(values):
    values = [v for v in values if v != ""]
    if not values:
        return "string"

    def date_ok(v):
        try:
            return re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v) and dt.date.fromisoformat(v).isoformat() == v
        except ValueError:
            return False

    def ts_ok(v):
        try:
            return re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}", v) and \
                dt.datetime.fromisoformat(v).isoformat() == v
        except ValueError:
            return False

    if all(is_int(v, 32) for v in values):
        return "int"
    if all(is_int(v) for v in values):
        return "bigint"
    if all(is_dec(v) for v in values):
        return "double"
    if all(date_ok(v) for v in values):
        return "date"
    if all(date_ok(v) or ts_ok(v) for v in values) and any(ts_ok(v) for v in values):
        return "timestamp"
    if all(v.lower() in ("true", "false") for v in values):
        return "boolean"
    return "string"


def test_inferred_types(spark, drops_dir, parsed):
    expected = []
    for name, (header, data, _) in parsed.items():
        for i, col in enumerate(header):
            expected.append((name, i + 1, col, infer([f[i] for _, _, f in data])))
    assert frames.diff(expected, frames.spark_rows(csv_jobs.csv_infer_schema(spark, drops_dir))) == ""


def test_merged_schema(spark, drops_dir, parsed):
    rejected = {c[0] for c in conflicts(parsed)}
    types = {"sale_id": "bigint", "units": "double", "unit_price": "double", "total_price": "double"}
    order, counts = [], defaultdict(set)
    for name in sorted(parsed):
        if name in rejected:
            continue
        for col in parsed[name][0]:
            if col not in order:
                order.append(col)
            counts[col].add(name)
    expected = [(c, i + 1, len(counts[c]), types.get(c, "string")) for i, c in enumerate(order)]
    assert frames.diff(expected, frames.spark_rows(csv_jobs.schema_merge_across_drops(spark, drops_dir))) == ""
