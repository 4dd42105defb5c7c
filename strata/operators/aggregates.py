"""Gold aggregates and profiling estimates over silver clean."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from strata.functions import cents, customer_key
from strata.session import stored
from strata.sources.feed import CORRECTABLE_COLUMNS

GOLD_KEYS = ["sale_date", "store_id", "channel"]
GOLD_COLUMNS = [*GOLD_KEYS, "revenue", "total_units"]


def daily_store_sales(silver: DataFrame) -> DataFrame:
    """Revenue and units per sale date, store and channel.

    Each price is rounded half-up to cents and summed exactly as a decimal, so
    totals do not depend on row order; NaN and NULL prices are skipped. NULL keys
    form groups of their own. Sums aggregate map-side first, so a hot store
    costs one partial row per task before the shuffle.
    """
    return silver.groupBy(*GOLD_KEYS).agg(
        F.sum(cents("total_price")).cast(DecimalType(28, 2)).alias("revenue"),
        F.sum("units").alias("total_units"),
    )


def daily_store_sales_by_load(upserts: DataFrame, after: date | None) -> tuple[DataFrame, DataFrame]:
    """:func:`daily_store_sales` as it stood after each load day, for the sale dates that the day changed.

    ``upserts`` holds all deliveries of sales with their ``load_date``, one per sale and day; a later one replaces
    an earlier. Load days up to ``after`` are left out of the result, but their sales count.
    Returns the groups, with their load_date, and (load_date, sale_date): what each day changed,
    dates that a sale left included.

    Deliveries are first added up by the time for which they held, so what is repeated for the
    days of a changed date is a few sums for each store, not its sales.
    """
    held = Window.partitionBy("sale_id").orderBy("load_date")
    periods = upserts.select(*GOLD_KEYS, "total_price", "units", "load_date", F.lead("load_date").over(held).alias("until"))
    sums = periods.groupBy(*GOLD_KEYS, "load_date", "until").agg(F.sum(cents("total_price")).alias("revenue"), F.sum("units").alias("total_units"))
    sums = stored(sums, "sums-by-load")
    is_new = F.lit(True) if after is None else F.col("day") > F.lit(after)
    days = sums.select("sale_date", F.explode(F.array("load_date", "until")).alias("day")).where(F.col("day").isNotNull() & is_new)
    # At most one list of load days for each sale date.
    changed = days.groupBy(F.col("sale_date").alias("_date")).agg(F.collect_set("day").alias("days"))
    standing = F.filter("days", lambda d: (d >= F.col("load_date")) & (F.col("until").isNull() | (d < F.col("until"))))
    repeated = sums.join(changed, F.col("sale_date").eqNullSafe(F.col("_date"))).select(*GOLD_KEYS, "revenue", "total_units", F.explode(standing).alias("load_date"))
    groups = repeated.groupBy("load_date", *GOLD_KEYS).agg(F.sum("revenue").cast(DecimalType(28, 2)).alias("revenue"), F.sum("total_units").alias("total_units"))
    return groups, changed.select(F.explode("days").alias("load_date"), F.col("_date").alias("sale_date"))


def revenue_revisions(choices: DataFrame) -> DataFrame:
    """Each change of a gold row's revenue from one load day to the next, with the figure before.

    ``choices`` holds the rows that stood in silver, with the ``load_date`` on which each replaced
    the row of its sale before. Revenue is NULL while gold has no such row. A row adds its price on
    its load date and takes it back when it is replaced, so each day costs only what it changed.
    """
    held = Window.partitionBy("sale_id").orderBy("load_date")
    periods = choices.select(*GOLD_KEYS, cents("total_price").alias("price"), "load_date", F.lead("load_date").over(held).alias("until"))
    steps = F.array(F.struct(F.col("load_date").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign")))
    moved = periods.where("price IS NOT NULL").select(*GOLD_KEYS, "price", F.explode(steps).alias("step")).where("step.day IS NOT NULL")
    signed = F.when(F.col("step.sign") > 0, F.col("price")).otherwise(-F.col("price"))
    daily = moved.groupBy(*GOLD_KEYS, F.col("step.day").alias("load_date")).agg(F.sum(signed).alias("change"), F.sum("step.sign").alias("priced"))
    by_day = Window.partitionBy(*GOLD_KEYS).orderBy("load_date")
    known = F.when(F.sum("priced").over(by_day) > 0, F.sum("change").over(by_day).cast(DecimalType(28, 2)))
    figures = daily.select(*GOLD_KEYS, "load_date", known.alias("revenue"))
    return figures.withColumn("previous_revenue", F.lag("revenue").over(by_day)).where("NOT revenue <=> previous_revenue")


def bought_together(silver: DataFrame) -> DataFrame:
    """Pairs of products that customers bought on one day, with the baskets that hold both and each, and the lift.

    A basket is the set of products of one customer and sale date. Rows without a customer, date or
    product belong to none. Equal baskets are counted first, and each kind is then taken apart once.
    """
    known = silver.select(customer_key().alias("customer"), "sale_date", "product").where("customer != '' AND sale_date IS NOT NULL AND product IS NOT NULL")
    # A basket holds each product once, so its size is bounded by the range of products.
    baskets = known.groupBy("customer", "sale_date").agg(F.sort_array(F.collect_set("product")).alias("products"))
    kinds = stored(baskets.groupBy("products").agg(F.count(F.lit(1)).alias("n")), "baskets")
    total = kinds.agg(F.sum("n")).first()[0] or 0
    single = kinds.select("n", F.explode("products").alias("product")).groupBy("product").agg(F.sum("n").alias("n"))
    first = kinds.where(F.size("products") > 1).select("n", "products", F.posexplode("products").alias("at", "product_a"))
    rest = F.slice("products", F.col("at") + 2, F.size("products"))
    pairs = first.select("n", "product_a", F.explode(rest).alias("product_b")).groupBy("product_a", "product_b").agg(F.sum("n").alias("baskets"))
    counted = pairs.join(single.select(F.col("product").alias("product_a"), F.col("n").alias("baskets_a")), "product_a")
    counted = counted.join(single.select(F.col("product").alias("product_b"), F.col("n").alias("baskets_b")), "product_b")
    number = lambda name: F.col(name).cast("double")
    lift = number("baskets") * F.lit(float(total)) / (number("baskets_a") * number("baskets_b"))
    return counted.select("product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


def suspected_doubles(silver: DataFrame) -> DataFrame:
    """Groups of sales that agree in everything but their id and delivery: likely booked twice.

    Text is compared exactly; NULL equals NULL and NaN equals NaN.
    """
    ids = F.array_sort(F.collect_list("sale_id"))
    groups = silver.groupBy(*CORRECTABLE_COLUMNS).agg(ids.alias("sale_ids")).where(F.size("sale_ids") > 1)
    return groups.select(F.col("sale_ids")[0].alias("first_sale_id"), "sale_ids", F.size("sale_ids").cast("bigint").alias("sale_count"), *CORRECTABLE_COLUMNS)


def monthly_report(gold: DataFrame) -> DataFrame:
    """Revenue and units per month on three levels: store, channel and total.

    Each row has its share of the month's total revenue, and the revenue of the same group one
    calendar month earlier. Columns that a level does not use are NULL; a NULL key in gold is a
    group of its own. Shares of a total that is 0 or NULL are NULL.
    """
    level = F.array(*map(F.lit, ("store", "channel", "total")))
    month = F.trunc("sale_date", "month").alias("month")
    by_store = gold.groupBy(month, "channel", "store_id").agg(F.sum(F.col("revenue").cast(DecimalType(38, 2))).alias("revenue"), F.sum("total_units").alias("total_units"))
    # Gold shrinks to a row for each store and month before it is repeated for the levels.
    leveled = by_store.select("*", F.explode(level).alias("level")).select(
        "level", "month", F.when(F.col("level") != "total", F.col("channel")).alias("channel"),
        F.when(F.col("level") == "store", F.col("store_id")).alias("store_id"), "revenue", "total_units",
    )
    keys = ["level", "month", "channel", "store_id"]
    groups = leveled.groupBy(*keys).agg(F.sum("revenue").cast(DecimalType(38, 2)).alias("revenue"), F.sum("total_units").alias("total_units"))
    totals = groups.where("level = 'total'").select(F.col("month").alias("_month"), F.nullif(F.col("revenue").cast("double"), F.lit(0.0)).alias("_total"))
    before = Window.partitionBy("level", "channel", "store_id").orderBy("month")
    previous = F.when(F.lag("month").over(before) == F.add_months("month", -1), F.lag("revenue").over(before))
    shared = groups.withColumn("previous_revenue", previous).join(totals, F.col("month").eqNullSafe(F.col("_month")), "left")
    share = (F.col("revenue").cast("double") / F.col("_total")).alias("revenue_share")
    return shared.select(*keys, "revenue", "total_units", share, "previous_revenue")


def totals_reconciliation(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Silver and gold totals side by side; balanced when both pairs agree."""
    names = ["silver_revenue", "gold_revenue", "silver_units", "gold_units", "gold_rows"]
    money = DecimalType(38, 2)
    s = silver.select(
        cents("total_price").cast(money).alias("silver_revenue"),
        F.lit(None).cast(money).alias("gold_revenue"),
        F.col("units").alias("silver_units"),
        F.lit(None).cast("double").alias("gold_units"),
        F.lit(0).cast("bigint").alias("gold_rows"),
    )
    g = gold.select(
        F.lit(None).cast(money).alias("silver_revenue"),
        F.col("revenue").cast(money).alias("gold_revenue"),
        F.lit(None).cast("double").alias("silver_units"),
        F.col("total_units").alias("gold_units"),
        F.lit(1).cast("bigint").alias("gold_rows"),
    )
    totals = s.unionByName(g).agg(
        F.sum("silver_revenue").cast(money).alias("silver_revenue"),
        F.sum("gold_revenue").cast(money).alias("gold_revenue"),
        F.sum("silver_units").alias("silver_units"),
        F.sum("gold_units").alias("gold_units"),
        F.sum("gold_rows").cast("bigint").alias("gold_rows"),
    )
    return totals.select(
        *names,
        (
            F.col("silver_revenue").eqNullSafe(F.col("gold_revenue"))
            & F.col("silver_units").eqNullSafe(F.col("gold_units"))
        ).alias("balanced"),
    )


def approx_distinct_customers(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per sale date and store.

    A sketch takes 13 KB. Rows are dealt out by group first, so that each group has one sketch in one
    task, not one in every task.
    """
    dealt = silver.select("sale_date", "store_id", "customer_id").repartition("sale_date", "store_id")
    return dealt.groupBy("sale_date", "store_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def approx_sale_id_distinct(feed: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Rows with a sale id, an estimate of distinct ids and the duplicate share."""
    est = feed.agg(
        F.count("sale_id").alias("non_null_rows"),
        F.approx_count_distinct("sale_id", rsd).cast("double").alias("approx_distinct"),
    )
    return est.select(
        "non_null_rows",
        "approx_distinct",
        F.when(F.col("non_null_rows") > 0, 1 - F.col("approx_distinct") / F.col("non_null_rows")).alias(
            "approx_duplicate_share"
        ),
    )


def approx_price_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quantiles 0.01, 0.5 and 0.99 of line prices per channel (Greenwald-Khanna sketch)."""
    priced = silver.select(
        "channel",
        F.when(~F.isnan("total_price"), F.col("total_price")).alias("p"),
    )
    q = priced.groupBy("channel").agg(F.percentile_approx("p", [0.01, 0.5, 0.99], accuracy).alias("q"))
    return q.select("channel", F.col("q")[0].alias("p01"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p99"))


def layer_revenue(layers: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows and revenue of each layer, given its rows and the name of its price column; revenue is NULL without a price."""
    money = DecimalType(38, 2)
    totals = [
        rows.agg(F.count(F.lit(1)).alias("row_count"), F.sum(cents(price)).cast(money).alias("revenue")).select(F.lit(name).alias("layer"), "row_count", "revenue")
        for name, (rows, price) in layers.items()
    ]
    return reduce(DataFrame.unionByName, totals)
