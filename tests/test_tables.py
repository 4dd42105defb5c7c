"""Versioned tables: versions, time travel, copy-on-write changes and schema evolution."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strata.operators import changes
from strata.session import CODEC
from strata.sources.tables import TableError, VersionedTable

UTC = dt.timezone.utc
SCHEMA = "sale_id BIGINT, sale_date DATE, customer_id STRING, units DOUBLE"
D1, D2, D3 = dt.date(2024, 11, 25), dt.date(2024, 11, 26), dt.date(2024, 11, 27)
# Sales made up for the test; one has no date and no customer.
ROWS = [(1, D1, "C001", 2.0), (2, D1, "C002", 1.0), (5, D2, "C001", 2.0), (8, D3, "C007", 1.0), (9, None, None, 1.0)]


def at(h):
    return dt.datetime(2024, 12, 1, h, tzinfo=UTC)


def ids(df):
    return sorted(r["sale_id"] for r in df.collect())


def test_versions_and_time_travel(spark, table_root):
    t = VersionedTable(spark, f"{table_root}/clean", new=True)
    t.overwrite(spark.createDataFrame(ROWS, SCHEMA), partition_by=["sale_date"], at=at(10))
    t.delete_where(F.col("customer_id") == "C001", "customer_id = 'C001'", at=at(11))
    t.delete_where(F.col("customer_id") == "C007", "customer_id = 'C007'", at=at(12))
    t.restore(1, at=at(13))
    assert ids(t.read(0)) == [1, 2, 5, 8, 9]
    assert ids(t.read(1)) == [2, 8, 9]
    assert ids(t.read(2)) == [2, 9]
    assert ids(t.read()) == [2, 8, 9]
    assert t.version_as_of(dt.datetime(2024, 12, 1, 11, 30, tzinfo=UTC)) == 1
    with pytest.raises(TableError):
        t.read(7)
    with pytest.raises(TableError):
        t.read(as_of=at(9))
    hist = t.history().collect()
    assert [r["version"] for r in hist] == [3, 2, 1, 0]
    assert [r["operation"] for r in hist] == ["RESTORE", "DELETE", "DELETE", "WRITE"]
    assert hist[0]["operationParameters"]["version"] == "1"
    assert t.read().columns == ["sale_id", "sale_date", "customer_id", "units"]


def test_delete_keeps_null_predicate_rows_and_drops_empty_partitions(spark, table_root):
    t = VersionedTable(spark, f"{table_root}/clean", new=True)
    t.overwrite(spark.createDataFrame(ROWS, SCHEMA), partition_by=["sale_date"])
    t.delete_where(F.col("customer_id") == "C007", "customer_id = 'C007'")
    dates = {r["sale_date"] for r in t.read().select("sale_date").distinct().collect()}
    assert dates == {D1, D2, None}
    assert t.last_touched == [D3]


def test_update_and_merge(spark, table_root):
    t = VersionedTable(spark, f"{table_root}/clean", new=True)
    t.overwrite(spark.createDataFrame(ROWS, SCHEMA), partition_by=["sale_date"])
    t.update_where(F.col("sale_id") == 2, {"units": F.col("units") + 10}, "sale_id = 2")
    assert {r["sale_id"]: r["units"] for r in t.read().collect()}[2] == 11.0
    src = spark.createDataFrame([(2, D3, "C002", 3.0), (10, D2, "C010", 1.0)], SCHEMA)
    changes.upsert_rows(t, src)
    got = {r["sale_id"]: r for r in t.read().collect()}
    assert got[2]["sale_date"] == D3 and got[2]["units"] == 3.0 and 10 in got and len(got) == 6


def test_schema_evolution(spark, table_root):
    t = VersionedTable(spark, f"{table_root}/extracts", new=True)
    t.overwrite(spark.createDataFrame([(1, 2.0)], "sale_id BIGINT, units DOUBLE"))
    t.overwrite(spark.createDataFrame([(2, 3.0, "BF24")], "sale_id BIGINT, units DOUBLE, promo_code STRING"))
    t.overwrite(spark.createDataFrame([(3, "XMAS24")], "sale_id BIGINT, promo_code STRING"))
    with pytest.raises(TableError):
        t.overwrite(spark.createDataFrame([(4, "2 uds")], "sale_id BIGINT, units STRING"))
    assert t.current().version == 2
    assert t.read().collect()[0].asDict() == {"sale_id": 3, "units": None, "promo_code": "XMAS24"}
    assert t.read(0).columns == ["sale_id", "units"]


def test_small_merges_rewrite_only_their_dates(spark, table_root):
    t = VersionedTable(spark, f"{table_root}/clean", new=True)
    t.overwrite(spark.createDataFrame(ROWS, SCHEMA), partition_by=["sale_date"])
    for i in range(18):
        changes.upsert_rows(t, spark.createDataFrame([(100 + i, D1, "C1", 1.0)], SCHEMA))
        assert t.current().rewritten == [D1.isoformat()]
    rows = t.read().count()
    t.compact()
    assert rows == t.read().count() == len(ROWS) + 18 and len(t.current().fragments) == 1


def test_batched_appends(spark, table_root):
    t = VersionedTable(spark, f"{table_root}/bronze", new=True)
    df = spark.createDataFrame([(i, dt.date(2024, 10, 1 + i % 3)) for i in range(9)], "sale_id BIGINT, day DATE")
    versions = t.append_batches(df, "day")
    assert versions == [0, 1, 2]
    assert [t.read(v).count() for v in versions] == [3, 6, 9]
    assert t.read().columns == ["sale_id"]


def test_diff_compares_only_rewritten_partitions(spark, table_root):
    t = VersionedTable(spark, f"{table_root}/clean", new=True)
    t.overwrite(spark.createDataFrame(ROWS, SCHEMA), partition_by=["sale_date"])
    t.delete_where(F.col("customer_id") == "C001", "customer_id = 'C001'")
    t.update_where(F.col("sale_id") == 8, {"units": F.lit(5.0)}, "sale_id = 8")
    assert t.changed_partitions(0, 2) == [D1.isoformat(), D2.isoformat(), D3.isoformat()]
    got = sorted((r["change"], r["sale_id"]) for r in t.diff(0, 2).collect())
    assert got == [("added", 8), ("removed", 1), ("removed", 5), ("removed", 8)]
    assert t.history().collect()[0]["operationParameters"] == {"predicate": "sale_id = 8"}


def test_upserted_batches_hold_one_row_for_each_key(spark, table_root):
    t = VersionedTable(spark, f"{table_root}/clean", new=True)
    first = spark.createDataFrame([(1, "a", D1), (2, "a", D1), (2, "b", D2)], "sale_id BIGINT, state STRING, day DATE")
    t.append_batches(first, "day", operation="MERGE", upsert_key="sale_id")
    t.append_batches(spark.createDataFrame([(1, "c", D3), (3, "c", D3)], first.schema), "day", operation="MERGE", upsert_key="sale_id")
    seen = [sorted(map(tuple, t.read(v).collect())) for v in range(3)]
    assert seen == [[(1, "a"), (2, "a")], [(1, "a"), (2, "b")], [(1, "c"), (2, "b"), (3, "c")]]
    assert t.upserts().count() == 5
    with pytest.raises(TableError):
        t.append(spark.createDataFrame([(4, "d")], "sale_id BIGINT, state STRING"))
    t.compact()
    assert sorted(map(tuple, VersionedTable(spark, t.path).read().collect())) == seen[2]


def test_batches_renew_only_the_values_they_name(spark, table_root):
    t = VersionedTable(spark, f"{table_root}/gold", new=True)
    schema = "sale_date DATE, n BIGINT, day DATE"
    t.replace_batches(spark.createDataFrame([(D1, 1, D1), (D2, 1, D1), (None, 1, D1), (D2, 2, D2)], schema), "day", "sale_date",
                      {D1: [D1, D2, None], D2: [D2, D1]})
    t.replace_batches(spark.createDataFrame([(D3, 3, D3)], schema), "day", "sale_date", {D3: [D3]})
    seen = [sorted(map(tuple, t.read(v).collect()), key=str) for v in range(3)]
    assert seen[0] == sorted([(D1, 1), (D2, 1), (None, 1)], key=str)
    assert seen[1] == sorted([(D2, 2), (None, 1)], key=str)
    assert seen[2] == sorted([(D2, 2), (D3, 3), (None, 1)], key=str)


def test_expired_versions_lose_only_data_that_nobody_shares(spark, table_root):
    import os

    t = VersionedTable(spark, f"{table_root}/clean", new=True)
    t.overwrite(spark.createDataFrame(ROWS, SCHEMA), partition_by=["sale_date"])
    t.delete_where(F.col("customer_id") == "C001", "customer_id = 'C001'")
    t.delete_where(F.col("customer_id") == "C007", "customer_id = 'C007'")
    kept = ids(t.read())
    with pytest.raises(TableError):
        t.expire([2])
    assert t.expire([0]) == []
    assert ids(t.read(1)) == [2, 8, 9]
    assert t.expire([0, 1]) == []
    for table in (t, VersionedTable(spark, t.path)):
        assert [table.is_readable(v) for v in range(4)] == [False, False, True, False]
        assert ids(table.read()) == kept == [2, 9]
        for version in (0, 1):
            with pytest.raises(TableError):
                table.read(version)
        with pytest.raises(TableError):
            table.restore(1)
        assert [r["version"] for r in table.history().collect()] == [2, 1, 0]
    files = [os.path.join(folder, f) for folder, _, names in os.walk(t.path) for f in names if f.startswith("part-")]
    held = spark.read.option("basePath", f"{t.path}/data").parquet(*[f for f in files if "/data/" in f])
    assert held.where("customer_id IN ('C001', 'C007')").count() == 0


def test_data_of_other_writers_is_reported_not_deleted(spark, table_root):
    t = VersionedTable(spark, f"{table_root}/clean", new=True)
    t.overwrite(spark.createDataFrame(ROWS, SCHEMA))
    t.overwrite(spark.createDataFrame(ROWS[:1], SCHEMA))
    later = VersionedTable(spark, t.path)
    left = later.expire([0])
    assert len(left) == 1 and spark.read.parquet(left[0]).count() == len(ROWS)
    assert not later.is_readable(0)


def test_rows_that_stay_are_written_without_a_shuffle(spark, table_root, monkeypatch):
    writes, write = [], VersionedTable._write_folder

    def noted(self, df, partition_by, dealt=False):
        writes.append(dealt and "SortMergeJoin" not in df._jdf.queryExecution().executedPlan().toString())
        return write(self, df, partition_by, dealt)

    t = VersionedTable(spark, f"{table_root}/clean", new=True)
    t.overwrite(spark.createDataFrame(ROWS, SCHEMA), partition_by=["sale_date"])
    monkeypatch.setattr(VersionedTable, "_write_folder", noted)
    t.delete_where(F.col("sale_id") == 5, "sale_id = 5")
    t.delete_matching(F.col("customer_id"), spark.createDataFrame([("C002",), (None,)], "c STRING"), "some")
    t.update_matching(F.col("customer_id"), spark.createDataFrame([("C001",)], "c STRING"), {"units": F.lit(7.0)}, "some")
    assert writes == [True, True, True]
    assert sorted((r["sale_id"], r["units"]) for r in t.read().collect()) == [(1, 7.0), (8, 1.0), (9, 1.0)]
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_diff_compares_only_rows_that_may_differ(spark, table_root):
    t = VersionedTable(spark, f"{table_root}/pairs", new=True)
    # Text made up for the test: values that change their column, and one copy more.
    t.overwrite(spark.createDataFrame([(1, "x", None), (2, "y", None), (3, "z", "z"), (3, "z", "z")], "id INT, a STRING, b STRING"))
    t.overwrite(spark.createDataFrame([(1, "x", None), (2, None, "y"), (3, "z", "z")], "id INT, a STRING, b STRING"))
    diff = t.diff(0, 1)
    assert sorted(map(tuple, diff.collect()), key=str) == [("added", 2, None, "y"), ("removed", 2, "y", None), ("removed", 3, "z", "z")]
    assert "LeftSemi" in diff._jdf.queryExecution().optimizedPlan().toString()


def test_overwrite_from_a_table_with_the_same_partitions_moves_no_rows(spark, table_root, monkeypatch):
    source, target = (VersionedTable(spark, f"{table_root}/{name}", new=True) for name in ("all", "some"))
    source.overwrite(spark.createDataFrame(ROWS, SCHEMA), partition_by=["sale_date"])
    dealt, write = [], VersionedTable._write_folder
    monkeypatch.setattr(VersionedTable, "_write_folder", lambda *args, **kind: dealt.append(kind["dealt"]) or write(*args, **kind))
    target.overwrite(source.read().where("sale_id > 2"), partition_by=["sale_date"], in_place=True)
    assert dealt == [True] and ids(target.read()) == [5, 8, 9]


def test_files_of_tables_are_compressed_as_codec_says(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "packed"))
    rows = spark.range(20).selectExpr("id", "id % 2 AS part")
    table.overwrite(rows, partition_by=["part"])
    table.append(rows)
    files = list((tmp_path / "packed" / "data").rglob("*.parquet"))
    assert len(files) >= 4
    assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {CODEC.upper()} == {"ZSTD"}
