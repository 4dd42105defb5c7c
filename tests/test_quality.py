"""The rule engine on hand-built rows, checked against plain Python counting."""

import math

import pytest

from strata.operators import quality
from strata.operators.quality import QualityGateFailed, Rule

NAN = float("nan")
# Rows made up for the test: copies, NULLs, NaN, padded and foreign channel values.
ROWS = [
    (1, 1.0, 10.0, "STORE"),
    (1, 0.5, 0.005, "store"),
    (2, None, NAN, "ECOMMERCE "),
    (None, 3.0, 5.0, None),
    (3, 2000.0, None, "ECOMMERCE"),
    (3, 1.0, 1.0, "PHONE"),
    (4, NAN, 2.0, "STORE"),
]
SCHEMA = "sale_id BIGINT, units DOUBLE, total_price DOUBLE, channel STRING"
RULES = [
    Rule("A", "not_null", "sale_id"),
    Rule("B", "unique", "sale_id"),
    Rule("C", "between", "units", min_value=1.0),
    Rule("D", "between", "total_price", min_value=0.01),
    Rule("E", "in_set", "channel", value_set=("STORE", "ECOMMERCE")),
    Rule("F", "between", "units", min_value=1.0, max_value=1000.0),
]


def brute(rule, rows):
    col = {"sale_id": 0, "units": 1, "total_price": 2, "channel": 3}[rule.column_name]
    values = [r[col] for r in rows]
    n = len(values)
    nulls = sum(v is None for v in values)
    present = [v for v in values if v is not None]
    if rule.kind == "not_null":
        missing, unexpected, denom = 0, nulls, n
    else:
        missing, denom = nulls, n - nulls
        if rule.kind == "unique":
            unexpected = sum(1 for v in present if present.count(v) >= 2)
        elif rule.kind == "between":
            def bad(v):
                if isinstance(v, float) and math.isnan(v):
                    return rule.max_value is not None
                return (rule.min_value is not None and v < rule.min_value) or (
                    rule.max_value is not None and v > rule.max_value)
            unexpected = sum(bad(v) for v in present)
        else:
            unexpected = sum(v not in rule.value_set for v in present)
    percent = None if denom == 0 else 100.0 * unexpected / denom
    return (n, missing, unexpected, percent, unexpected == 0)


@pytest.mark.parametrize("rows", [ROWS, []])
def test_results_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["rule_id"]: r for r in quality.validate(df, RULES).collect()}
    assert sorted(got) == [r.rule_id for r in RULES]
    for rule in RULES:
        g = got[rule.rule_id]
        exp = brute(rule, rows)
        assert (g["element_count"], g["missing_count"], g["unexpected_count"]) == exp[:3], rule
        assert (g["unexpected_percent"] is None) == (exp[3] is None)
        if exp[3] is not None:
            assert g["unexpected_percent"] == pytest.approx(exp[3])
        assert g["success"] == exp[4]


def test_grouped_validation_matches_per_group(spark):
    rows = [(k % 2,) + r for k, r in enumerate(ROWS)]
    df = spark.createDataFrame(rows, "g INT, " + SCHEMA)
    got = {(r["g"], r["rule_id"]): r for r in quality.validate(df, RULES, by=["g"]).collect()}
    for g in (0, 1):
        part = [r[1:] for r in rows if r[0] == g]
        for rule in RULES:
            assert got[(g, rule.rule_id)]["unexpected_count"] == brute(rule, part)[2]


def test_verdict_and_gate(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    results = quality.validate(df, RULES)
    v = quality.verdict(results).collect()[0]
    assert not v["passed"] and v["rules_evaluated"] == len(RULES)
    assert v["failed_rules"] == sorted(v["failed_rules"]) and "A" in v["failed_rules"]
    with pytest.raises(QualityGateFailed) as err:
        quality.enforce(results)
    assert err.value.failed_rules == list(v["failed_rules"])
    empty = quality.validate(spark.createDataFrame([], SCHEMA), RULES)
    assert quality.gate_passes(empty)


def test_unexpected_value_summary_top_k(spark):
    rows = [(i, 0.5 if i % 3 else 0.25, 1.0, "x") for i in range(30)] + [(99, 0.75, 1.0, "y")]
    df = spark.createDataFrame(rows, SCHEMA)
    top = quality.unexpected_values(df, [Rule("C", "between", "units", min_value=1.0)], k=2).collect()
    assert [(r["rank"], r["value"], r["count"]) for r in top] == [(1, "0.5", 20), (2, "0.25", 10)]


def test_unknown_kind_is_rejected():
    with pytest.raises(ValueError):
        Rule("Z", "matches_regex", "x")
