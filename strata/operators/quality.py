"""The data-quality contract: rules, their evaluation, the gate and reports.

A contract is a small, fixed list of rules (the ``quality_rules`` table). Every
row-level rule of a suite is evaluated in one aggregation pass over the data;
each uniqueness rule needs one more aggregation (count per value), with
map-side partial counts so a hot value does not land in one task.

Result semantics, per rule:

* element_count is the number of rows checked;
* not_null counts NULLs as unexpected, has missing_count 0 and takes the
  percentage over all rows;
* unique, between and in_set skip NULLs, report them as missing_count and take
  the percentage over the non-missing rows;
* unique counts every row whose value occurs in two or more rows;
* between bounds are inclusive, a NULL bound is open, and NaN is above every
  number (Spark's own NaN semantics);
* in_set compares exactly: case, blanks and Unicode form matter;
* the percentage is NULL when its denominator is 0; success means no
  unexpected value, so an empty table passes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import number_text

RESULT_COLUMNS = [
    "rule_id", "kind", "column_name", "element_count", "missing_count",
    "unexpected_count", "unexpected_percent", "success",
]
KINDS = ("not_null", "unique", "between", "in_set")


class QualityGateFailed(RuntimeError):
    """The contract failed; carries the ids of the failed rules."""

    def __init__(self, failed_rules: list[str]):
        super().__init__(f"data contract failed: rules {', '.join(failed_rules)}")
        self.failed_rules = failed_rules


@dataclass(frozen=True)
class Rule:
    rule_id: str
    kind: str
    column_name: str
    suite: str = ""
    min_value: float | None = None
    max_value: float | None = None
    value_set: tuple = ()

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown rule kind {self.kind!r} in rule {self.rule_id}")

    @property
    def column(self) -> Column:
        return F.col(self.column_name)

    def unexpected(self) -> Column:
        """True for a row that breaks a row-level rule (NULLs never do, except not_null)."""
        c = self.column
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "between":
            out = F.lit(False)
            if self.min_value is not None:
                out = out | (c < F.lit(self.min_value))
            if self.max_value is not None:
                out = out | (c > F.lit(self.max_value))
            return c.isNotNull() & out
        if self.kind == "in_set":
            return c.isNotNull() & ~c.isin(*self.value_set) if self.value_set else c.isNotNull()
        raise ValueError("uniqueness is not a row-level test")

    def missing(self) -> Column:
        return F.lit(False) if self.kind == "not_null" else self.column.isNull()


def load_rules(rules_df: DataFrame, suite: str | None = None, rule_ids: list[str] | None = None,
               kind: str | None = None) -> list[Rule]:
    """Read a contract from a rules table. The table is the contract itself: a
    handful of rows, so it is collected to the driver to build expressions."""
    df = rules_df
    if suite is not None:
        df = df.where(F.col("suite") == suite)
    if rule_ids is not None:
        df = df.where(F.col("rule_id").isin(*rule_ids))
    if kind is not None:
        df = df.where(F.col("kind") == kind)
    rules = [
        Rule(
            rule_id=r["rule_id"],
            kind=r["kind"],
            column_name=r["column_name"],
            suite=r["suite"],
            min_value=r["min_value"],
            max_value=r["max_value"],
            value_set=tuple(r["value_set"] or ()),
        )
        for r in df.collect()
    ]
    return sorted(rules, key=lambda r: r.rule_id)


def _result_struct(rule: Rule, n: Column, missing: Column, unexpected: Column) -> Column:
    denom = n if rule.kind == "not_null" else n - missing
    percent = F.when(denom > 0, F.lit(100.0) * unexpected / denom)
    return F.struct(
        F.lit(rule.rule_id).alias("rule_id"),
        F.lit(rule.kind).alias("kind"),
        F.lit(rule.column_name).alias("column_name"),
        n.cast("bigint").alias("element_count"),
        missing.cast("bigint").alias("missing_count"),
        unexpected.cast("bigint").alias("unexpected_count"),
        percent.cast("double").alias("unexpected_percent"),
        (unexpected == 0).alias("success"),
    )


def _row_level_results(df: DataFrame, rules: list[Rule], by: list[str]) -> DataFrame | None:
    if not rules:
        return None
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, r in enumerate(rules):
        aggs.append(F.count_if(r.missing()).alias(f"_m{i}"))
        aggs.append(F.count_if(r.unexpected()).alias(f"_u{i}"))
    counted = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    structs = [_result_struct(r, F.col("_n"), F.col(f"_m{i}"), F.col(f"_u{i}")) for i, r in enumerate(rules)]
    return counted.select(*by, F.inline(F.array(*structs)))


def _unique_results(df: DataFrame, rule: Rule, by: list[str]) -> DataFrame:
    per_value = df.groupBy(*by, rule.column.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    counted = per_value.groupBy(*by).agg(
        F.coalesce(F.sum("_c"), F.lit(0)).alias("_n"),
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_c"))), F.lit(0)).alias("_m"),
        F.coalesce(F.sum(F.when(F.col("_v").isNotNull() & (F.col("_c") >= 2), F.col("_c"))), F.lit(0)).alias("_u"),
    )
    return counted.select(*by, F.inline(F.array(_result_struct(rule, F.col("_n"), F.col("_m"), F.col("_u")))))


def validate(df: DataFrame, rules: list[Rule], by: list[str] | None = None) -> DataFrame:
    """One result row per rule (and per group of ``by``), over every row of ``df``.

    Without ``by``, an empty frame still gives one passing row per rule.
    """
    by = list(by or [])
    frames = []
    row_level = _row_level_results(df, [r for r in rules if r.kind != "unique"], by)
    if row_level is not None:
        frames.append(row_level)
    frames.extend(_unique_results(df, r, by) for r in rules if r.kind == "unique")
    if not frames:
        raise ValueError("no rules to evaluate")
    return reduce(DataFrame.unionByName, frames).select(*by, *RESULT_COLUMNS)


def verdict(results: DataFrame) -> DataFrame:
    """passed, the failed rule ids in ascending order, and the number of rules."""
    return results.agg(
        F.coalesce(F.bool_and("success"), F.lit(True)).alias("passed"),
        F.array_sort(F.coalesce(F.collect_list(F.when(~F.col("success"), F.col("rule_id"))), F.array())).alias(
            "failed_rules"
        ),
        F.count(F.lit(1)).cast("int").alias("rules_evaluated"),
    )


def enforce(results: DataFrame) -> None:
    """Raise :class:`QualityGateFailed` unless every rule succeeded.

    The failed rule ids are bounded by the size of the contract.
    """
    row = verdict(results).collect()[0]
    if not row["passed"]:
        raise QualityGateFailed(list(row["failed_rules"]))


def gate_passes(results: DataFrame) -> bool:
    return bool(verdict(results).collect()[0]["passed"])


def _value_text(column: str, dtype: str) -> Column:
    if dtype == "date":
        return F.date_format(column, "yyyy-MM-dd")
    return number_text(column) if dtype in ("double", "float") else F.col(column).cast("string")


def unexpected_values(df: DataFrame, rules: list[Rule], k: int = 20) -> DataFrame:
    """The ``k`` most frequent offending values per rule, ties by value ascending.

    Values are ranked in their own type, then rendered as text: a date as
    yyyy-MM-dd, a number in its plain shortest form, NULL for NULL. All rules
    share one pass, one count and one ranking, whose partial group limit comes
    before its shuffle.
    """
    types = {df.schema[r.column_name].dataType for r in rules}
    fields = {f"v{i}": t for i, t in enumerate(sorted(types, key=lambda t: t.simpleString()))}

    def failed(r: Rule) -> Column:
        own = df.schema[r.column_name].dataType
        values = [(r.column if t == own else F.lit(None).cast(t)).alias(name) for name, t in fields.items()]
        counts = r.column.isNotNull() if r.kind == "unique" else r.unexpected()
        return F.when(counts, F.struct(F.lit(r.rule_id).alias("rule_id"), F.lit(2 if r.kind == "unique" else 1).alias("least"), *values))

    found = df.select(F.explode(F.array_compact(F.array(*map(failed, rules)))).alias("f")).select("f.*")
    counted = found.groupBy("rule_id", "least", *fields).agg(F.count(F.lit(1)).alias("count")).where("count >= least")
    order = Window.partitionBy("rule_id").orderBy(F.desc("count"), *map(F.asc_nulls_first, fields))
    ranked = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    text = F.coalesce(*(_value_text(name, t.typeName()) for name, t in fields.items()))
    return ranked.select("rule_id", F.col("rank").cast("int").alias("rank"), text.alias("value"), "count")


def results_without_rows(groups: DataFrame, rules: list[Rule]) -> DataFrame:
    """The passing results of groups that hold no row: nothing checked, nothing unexpected."""
    zero = F.lit(0)
    return groups.select("*", F.inline(F.array(*(_result_struct(r, zero, zero, zero) for r in rules)))).select(*groups.columns, *RESULT_COLUMNS)


def broken_rules(rules: list[Rule]) -> Column:
    """The ids of all row-level rules that a row breaks, ascending; an empty list for a row that breaks none."""
    broken = [F.when(r.unexpected(), F.lit(r.rule_id)) for r in sorted(rules, key=lambda r: r.rule_id) if r.kind != "unique"]
    return F.array_compact(F.array(*broken)).cast("array<string>")


def rejected_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows that break a row-level rule, with ``failed_rules``: the ids of all that they break, ascending."""
    return df.withColumn("failed_rules", broken_rules(rules)).where(F.size("failed_rules") > 0)


def accepted_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows that break no row-level rule: those that :func:`rejected_rows` leaves."""
    return df.where(F.size(broken_rules(rules)) == 0)


def pass_rates(results: DataFrame, run: str) -> DataFrame:
    """Per rule, over stored runs named by column ``run``: runs, runs passed, pass rate and the last run that failed."""
    counted = results.groupBy("rule_id", "column_name").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if("success").alias("runs_passed"),
        F.max(F.when(~F.col("success"), F.col(run))).alias("last_failed_run"),
    )
    return counted.select("rule_id", "column_name", "runs", "runs_passed", (F.col("runs_passed") / F.col("runs")).alias("pass_rate"), "last_failed_run")


def rollup_per_column(results: DataFrame, by: list[str]) -> DataFrame:
    """Rules evaluated, passed and failed per group and column."""
    return results.groupBy(*by, "column_name").agg(
        F.count(F.lit(1)).cast("int").alias("rules_evaluated"),
        F.count_if(F.col("success")).cast("int").alias("rules_passed"),
        F.count_if(~F.col("success")).cast("int").alias("rules_failed"),
    )
