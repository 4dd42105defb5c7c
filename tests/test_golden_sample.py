"""The ten-row sample sale file of the original single-machine flow, end to end.

The file is read as CSV with inferred types, run through bronze, silver, the
eight-rule contract, gold and the erasure of customer C001, and checked
against results worked out by hand.
"""

from decimal import Decimal

from pyspark.sql import functions as F

from strata.operators import quality
from strata.operators.quality import Rule
from strata.plans.medallion import run_daily_flow
from strata.sources.csv_files import read_csv
from strata.sources.tables import VersionedTable

# Column names of the sample file and the names the library uses.
NAMES = {
    "id_venta": "sale_id", "fecha": "sale_date", "id_tienda": "store_id", "canal": "channel",
    "id_cliente": "customer_id", "producto": "product", "unidades": "units",
    "precio_unitario": "unit_price", "precio_total": "total_price",
}
SAMPLE = """id_venta,fecha,id_tienda,canal,id_cliente,producto,unidades,precio_unitario,precio_total
1,2024-11-25,TIENDA_001,TIENDA,C001,ZAPATO,2,50,100
2,2024-11-25,TIENDA_001,TIENDA,C002,CAMISA,1,30,30
3,2024-11-25,ONLINE_001,ECOMMERCE,C003,ZAPATO,1,55,55
4,2024-11-26,TIENDA_002,TIENDA,C004,PANTALON,1,40,40
5,2024-11-26,TIENDA_001,TIENDA,C001,CAMISA,2,25,50
6,2024-11-26,ONLINE_001,ECOMMERCE,C005,ABRIGO,1,120,120
7,2024-11-26,ONLINE_001,ECOMMERCE,C006,ZAPATO,0,60,0
8,2024-11-27,TIENDA_002,TIENDA,C007,ZAPATO,1,50,50
9,2024-11-27,TIENDA_002,TIENDA,C007,ZAPATO,1,50,50
9,2024-11-27,TIENDA_002,TIENDA,C007,ZAPATO,1,50,50
"""
# The eight rules of the sample's contract (channel values in its own language).
RULES = [
    Rule("R1", "not_null", "sale_id"),
    Rule("R2", "unique", "sale_id"),
    Rule("R3", "between", "units", min_value=1.0),
    Rule("R4", "between", "total_price", min_value=0.01),
    Rule("R5", "in_set", "channel", value_set=("TIENDA", "ECOMMERCE")),
    Rule("R6", "not_null", "sale_date"),
    Rule("R7", "not_null", "customer_id"),
    Rule("R8", "not_null", "product"),
]
GOLD = {
    ("2024-11-25", "ONLINE_001", "ECOMMERCE"): ("55.00", 1),
    ("2024-11-25", "TIENDA_001", "TIENDA"): ("130.00", 3),
    ("2024-11-26", "ONLINE_001", "ECOMMERCE"): ("120.00", 1),
    ("2024-11-26", "TIENDA_001", "TIENDA"): ("50.00", 2),
    ("2024-11-26", "TIENDA_002", "TIENDA"): ("40.00", 1),
    ("2024-11-27", "TIENDA_002", "TIENDA"): ("100.00", 2),
}


def test_sample_flow(spark, tmp_path):
    path = tmp_path / "sales.csv"
    path.write_text(SAMPLE)
    raw = read_csv(spark, str(path))
    assert dict(raw.dtypes)["fecha"] == "date" and dict(raw.dtypes)["unidades"] == "int"
    feed = raw.select(*[F.col(k).alias(v) for k, v in NAMES.items()])
    requests = spark.createDataFrame([("C001",)], "customer_id STRING")
    root = str(tmp_path / "lake")
    summary = {r["layer"]: r for r in run_daily_flow(spark, feed, RULES, requests, root).collect()}
    assert summary["bronze"]["row_count"] == 10
    assert summary["silver_quarantine"]["row_count"] == 1
    assert summary["silver_clean"]["row_count"] == 8
    assert summary["duplicates_dropped"]["row_count"] == 1
    assert summary["gold"]["gate_passed"] and summary["gold"]["row_count"] == 6
    assert summary["silver_clean_erased"]["row_count"] == 6

    gold = VersionedTable(spark, f"{root}/gold").read()
    got = {(r["sale_date"].isoformat(), r["store_id"], r["channel"]): (str(r["revenue"]), r["total_units"])
           for r in gold.collect()}
    assert got == GOLD
    assert sum(Decimal(v[0]) for v in got.values()) == Decimal("495.00")

    clean = VersionedTable(spark, f"{root}/silver_clean")
    erased = clean.read()
    assert sorted(r["sale_id"] for r in erased.collect()) == [2, 3, 4, 6, 8, 9]
    assert erased.agg(F.sum("total_price")).collect()[0][0] == 345
    assert [(r["version"], r["operation"]) for r in clean.history().collect()] == [(1, "DELETE"), (0, "WRITE")]
    quarantined = VersionedTable(spark, f"{root}/silver_quarantine").read().collect()
    assert [r["sale_id"] for r in quarantined] == [7]
    results = VersionedTable(spark, f"{root}/quality_results").read()
    assert quality.gate_passes(results)


def test_failed_gate_halts_before_gold(spark, tmp_path):
    from strata.operators.quality import QualityGateFailed

    path = tmp_path / "sales.csv"
    path.write_text(SAMPLE)
    feed = read_csv(spark, str(path)).select(*[F.col(k).alias(v) for k, v in NAMES.items()])
    strict = [*RULES, Rule("R9", "between", "units", max_value=1.0)]
    root = str(tmp_path / "lake")
    requests = spark.createDataFrame([("C001",)], "customer_id STRING")
    try:
        run_daily_flow(spark, feed, strict, requests, root, raise_on_failure=True)
    except QualityGateFailed as err:
        assert err.failed_rules == ["R9"]
    else:
        raise AssertionError("the gate must fail on units above 1")
    assert not VersionedTable(spark, f"{root}/gold").exists()
    assert [r["operation"] for r in VersionedTable(spark, f"{root}/silver_clean").history().collect()] == ["WRITE"]
    assert VersionedTable(spark, f"{root}/quality_results").read().where("rule_id = 'R9' AND NOT success").count() == 1
