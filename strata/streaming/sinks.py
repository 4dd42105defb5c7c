"""``foreachBatch`` sinks that publish micro-batches into versioned tables.

Every write happens once per micro-batch: the version that holds the rows names
the stream and batch id, and a write whose version exists already (the stream
stopped after it, but before its checkpoint) is skipped. State lives in tables,
never in driver memory, so a restarted stream resumes from its checkpoint and
its tables alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import first_by_order, first_of_repeated
from strata.operators import aggregates, changes, erasure, quality, refine
from strata.session import stored
from strata.sources.feed import FEED_COLUMNS
from strata.sources.tables import VersionedTable
from strata.streaming.replay import DAY


class BatchSink:
    """Base sink: :meth:`process` publishes a batch with one :meth:`once` for each table."""

    name = "stream"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._tables: dict[str, VersionedTable] = {}

    def tag(self, batch_id: int) -> dict:
        return {"stream": self.name, "stream_batch": str(batch_id)}

    def once(self, name: str, batch_id: int, write: Callable[[VersionedTable, dict], int]) -> None:
        """Call ``write`` with a table and the batch's tags, unless a version with these tags exists."""
        table = self.table(name)
        if table.version_with(self.tag(batch_id)) is None:
            write(table, self.tag(batch_id))

    def append_once(self, name: str, batch_id: int, rows: DataFrame, partition_by=()) -> None:
        self.once(name, batch_id, lambda table, tags: table.append(rows, tags=tags, partition_by=partition_by))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            self.process(batch, batch_id)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def table(self, name: str) -> VersionedTable:
        if name not in self._tables:
            self._tables[name] = VersionedTable(self.spark, f"{self.root}/{name}")
        return self._tables[name]


class AppendSink(BatchSink):
    """Append each batch (optionally transformed) to one table."""

    def __init__(self, spark, root, table: str, transform=None, partition_by=(), name="append"):
        super().__init__(spark, root)
        self.target, self.transform, self.partition_by, self.name = table, transform, tuple(partition_by), name

    def process(self, batch, batch_id):
        rows = batch.drop(DAY)
        if self.transform is not None:
            rows = self.transform(rows)
        self.append_once(self.target, batch_id, rows, self.partition_by)


def earliest_delivery_order() -> list:
    """Earliest ingested_at first, then the first in ascending order of the other columns."""
    return [F.col("ingested_at").asc(), *refine.tie_break_order(FEED_COLUMNS)]


class FirstArrivalSink(BatchSink):
    """Silver clean kept by first valid delivery: later copies never replace a sale."""

    name = "silver_first_arrival"

    def process(self, batch, batch_id):
        valid = refine.valid_rows(refine.normalize_dates(batch.drop(DAY)))
        first = first_of_repeated(valid, ["sale_id"], earliest_delivery_order())
        target = self.table("silver_clean")
        if target.current() is not None:
            first = first.join(target.read().select("sale_id"), "sale_id", "left_anti")
        self.append_once("silver_clean", batch_id, first, ["sale_date"])


class WatermarkedSalesSink(BatchSink):
    """Daily store sales under an event-time watermark on sale_date.

    The watermark of a delivery day is the greatest sale_date delivered on
    earlier days minus ``delay_days``; sales dated after their own delivery do not
    move it. Rows dated before it are late: listed in
    ``late_rows`` and dropped. Kept valid rows are deduplicated by first
    delivery across the whole stream (table ``accepted``). A day's groups are
    emitted to ``daily_sales`` once the watermark passes it, and never change
    afterwards; :meth:`flush` emits the rest when the stream ends.
    """

    name = "daily_sales_watermark"

    def __init__(self, spark, root, delay_days: int = 3):
        super().__init__(spark, root)
        self.delay = delay_days

    def _day_max(self) -> DataFrame | None:
        t = self.table("day_max")
        return t.read() if t.current() is not None else None

    def process(self, batch, batch_id):
        rows = refine.normalize_dates(batch).withColumnRenamed(DAY, "load_date")
        sold = F.when(F.col("sale_date") <= F.col("load_date"), F.col("sale_date"))
        batch_days = rows.groupBy("load_date").agg(F.max(sold).alias("max_sale_date"))
        known = self._day_max()
        days = batch_days if known is None else known.unionByName(batch_days)
        # One row per delivery day: a bounded set, so the global order is cheap.
        before = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
        marks = days.groupBy("load_date").agg(F.max("max_sale_date").alias("max_sale_date")).select(
            "load_date", F.date_sub(F.max("max_sale_date").over(before), self.delay).alias("watermark")
        )
        # Stored, as each use would go through the whole batch again.
        marked = rows.join(F.broadcast(stored(marks, "watermarks")), "load_date", "left")
        late = marked.where(F.col("sale_date") < F.col("watermark"))
        self.append_once("late_rows", batch_id, late.select("sale_id", "sale_date", "ingested_at", "watermark"))
        kept = marked.where(F.col("sale_date").isNotNull() & F.coalesce(F.col("sale_date") >= F.col("watermark"), F.lit(True)))
        first = first_of_repeated(refine.valid_rows(kept.select(*FEED_COLUMNS)), ["sale_id"], earliest_delivery_order())
        accepted = self.table("accepted")
        if accepted.current() is not None:
            first = first.join(accepted.read().select("sale_id"), "sale_id", "left_anti")
        self.append_once("accepted", batch_id, first, ["sale_date"])
        self.append_once("day_max", batch_id, batch_days)
        if self.table("daily_sales").version_with(self.tag(batch_id)) is None:
            self._emit(batch_id, final=False)

    def _emit(self, batch_id, final: bool) -> None:
        """Publish the groups of dates the watermark passed since the last emission.

        Rows accepted later are never dated before the watermark, so the dates
        in [previous horizon, new horizon) are final; each date is emitted once.
        """
        accepted = self.table("accepted")
        if accepted.current() is None:
            return
        out = self.table("daily_sales")
        last = out.current().tags if out.current() is not None else {}
        previous, flushed = last.get("horizon"), "flushed" in last
        rows = accepted.read()
        if previous is not None and not flushed:
            rows = rows.where(F.col("sale_date") >= F.lit(previous).cast("date"))
        horizon = None
        if not final:
            # The stream's current watermark: one scalar.
            horizon = self._day_max().agg(F.date_sub(F.max("max_sale_date"), self.delay)).collect()[0][0]
            if horizon is None or (previous is not None and horizon.isoformat() <= previous):
                return
            rows = rows.where(F.col("sale_date") < F.lit(horizon))
        reached = horizon.isoformat() if horizon else previous
        tags = {**self.tag(batch_id), **({"horizon": reached} if reached else {}), **({"flushed": "true"} if final else {})}
        groups = aggregates.daily_store_sales(rows)
        if flushed:  # dates that a flush published early may have had more sales since
            out.overwrite(groups, tags=tags, partition_by=["sale_date"])
        else:
            out.append(groups, tags=tags, partition_by=["sale_date"])

    def flush(self) -> None:
        """Emit the groups the watermark has not passed yet, at the end of the stream.

        A stream that goes on afterwards replaces them once the watermark moves.
        """
        self._emit(-1, final=True)


class CorrectionSink(BatchSink):
    """Merge each batch of correction messages into silver clean (one MERGE version).

    ``applied`` keeps the deciding (changed_at, correction_id) per sale; a
    message no newer than it (a replay, or a late copy) acts no more.
    """

    name = "corrections"

    def process(self, batch, batch_id):
        latest = changes.latest_per_sale(changes.distinct_messages(batch.drop(DAY)))
        applied = self.table("applied")
        if applied.current() is not None:
            # Only the sales this batch names: the state is semi-joined before it is aggregated.
            mine = applied.read().join(latest.select("sale_id"), "sale_id", "left_semi")
            seen = mine.groupBy("sale_id").agg(F.max(F.struct("changed_at", "correction_id")).alias("seen"))
            latest = latest.join(seen, "sale_id", "left").where(
                F.col("seen").isNull() | (F.struct("changed_at", "correction_id") > F.col("seen"))
            ).drop("seen")
        merged = changes.as_changes(latest)
        self.once("silver_clean", batch_id, lambda silver, tags: changes.merge_changes(silver, merged, tags=tags))
        self.append_once("applied", batch_id, latest.select("sale_id", "changed_at", "correction_id"))


class ErasureSink(BatchSink):
    """Delete the requested customers of each batch from silver clean (one DELETE version)."""

    name = "erasure"

    def process(self, batch, batch_id):
        requests = batch.drop(DAY)
        self.once("silver_clean", batch_id, lambda silver, tags: erasure.erase_requested(silver, requests, tags=tags))


class LoadDayQualitySink(BatchSink):
    """Refine each delivery day on its own and check it against the contract; a day without a valid row passes."""

    name = "quality_per_load_day"

    def __init__(self, spark, root, rules: list[quality.Rule]):
        super().__init__(spark, root)
        self.rules = rules

    def process(self, batch, batch_id):
        rows = refine.valid_rows(refine.normalize_dates(batch)).withColumnRenamed(DAY, "load_date")
        day_clean = first_by_order(rows, ["sale_id", "load_date"], refine.tie_break_order(FEED_COLUMNS))
        valid = F.bool_or(F.coalesce(refine.is_valid(), F.lit(False)))
        without = batch.groupBy(F.col(DAY).alias("load_date")).agg(valid.alias("valid")).where("NOT valid").select("load_date")
        results = quality.validate(day_clean, self.rules, by=["load_date"]).unionByName(quality.results_without_rows(without, self.rules))
        self.append_once("quality_results", batch_id, results)


__all__ = [
    "AppendSink",
    "BatchSink",
    "CorrectionSink",
    "ErasureSink",
    "FirstArrivalSink",
    "LoadDayQualitySink",
    "WatermarkedSalesSink",
]
