"""Till CSV drop files, stored one text line per row, parsed with Spark expressions.

Each file is its lines in ``line_no`` order. A leading byte-order mark and a
trailing carriage return are removed from every line; line 1 is the header.
Fields are comma separated; a double-quoted field may hold commas, and a
doubled quote inside it stands for one quote. Splitting is a regular
expression evaluated by the JVM per line, so files of any size are parsed in
parallel, line by line, with no Python on the hot path; headers reach data
lines through a join on the file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import parse_iso_date

# One field after a comma: quoted text with what follows its closing quote (which a
# truncated line may lack), or unquoted text. A comma is prepended to each line
# so every field, the first and empty ones included, has one. Nothing is given
# back once matched, so long fields need no deep stack.
QUOTED = r'"([^"]*+(?:""[^"]*+)*+)"?'
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"?[^,]*+|[^,]*+)'
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
LOCAL_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"

# The fixed bronze schema of the drops, in output order, with its value types.
BRONZE_COLUMNS = {
    "sale_id": "bigint",
    "sale_date": "string",
    "store_id": "string",
    "channel": "string",
    "customer_id": "string",
    "product": "string",
    "units": "double",
    "unit_price": "double",
    "total_price": "double",
    "promo_code": "string",
}
NUMERIC_COLUMNS = ("sale_id", "units", "unit_price", "total_price")


def clean_line(c: Column) -> Column:
    """The line without a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(c, r"^\x{FEFF}", ""), r"\r\z", "")


def split_fields(c: Column) -> Column:
    """CSV fields of a cleaned line, quotes removed and doubled quotes collapsed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(FIELD_PATTERN), 1)
    inside = lambda f: F.regexp_replace(F.regexp_extract(f, f"^{QUOTED}", 1), '""', '"')
    after = lambda f: F.regexp_replace(f, f"^{QUOTED}", "")
    return F.transform(raw, lambda f: F.when(f.startswith('"'), F.concat(inside(f), after(f))).otherwise(f))


def is_integer(text: Column, bits: int = 64) -> Column:
    """Text holding an integer that fits ``bits`` (blanks around allowed)."""
    t = F.trim(text)
    target = "int" if bits == 32 else "bigint"
    return t.rlike(INTEGER_PATTERN) & t.try_cast(target).isNotNull()


def is_decimal(text: Column) -> Column:
    """Text holding a decimal number: optional sign, digits, optional fraction."""
    return F.trim(text).rlike(DECIMAL_PATTERN)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Lines with their cleaned text and fields, joined to their file's header.

    Columns: file_name, line_no, line, clean, fields, header, expected_count.
    """
    cleaned = lines.select("file_name", "line_no", "line", clean_line(F.col("line")).alias("clean"))
    headers = cleaned.where(F.col("line_no") == 1).select(
        "file_name",
        F.col("clean").alias("header_text"),
        split_fields(F.col("clean")).alias("header"),
    )
    return (
        cleaned.join(headers, "file_name", "inner")
        .select(
            "file_name", "line_no", "line", "clean", "header_text", "header",
            split_fields(F.col("clean")).alias("fields"),
            F.size("header").alias("expected_count"),
        )
    )


def data_lines(parsed: DataFrame) -> DataFrame:
    """Lines that carry data: not line 1, not empty and not a repeated header."""
    return parsed.where(
        (F.col("line_no") > 1) & (F.col("clean") != "") & (F.col("clean") != F.col("header_text"))
    )


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their header's."""
    rows = data_lines(parsed).withColumn("field_count", F.size("fields"))
    return rows.where(F.col("field_count") != F.col("expected_count")).select(
        "file_name", "line_no", "line", F.col("field_count").cast("int"), F.col("expected_count").cast("int")
    )


def well_formed(parsed: DataFrame) -> DataFrame:
    return data_lines(parsed).where(F.size("fields") == F.col("expected_count"))


def field_of(name: str) -> Column:
    """The field under header column ``name``, NULL when the header lacks it."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.element_at(F.col("fields"), pos.cast("int")))


def type_conflicts(good: DataFrame) -> DataFrame:
    """Per file and numeric column, non-empty fields that are not numbers."""
    checks = []
    for name in NUMERIC_COLUMNS:
        value = field_of(name)
        ok = is_integer(value) if name == "sale_id" else is_decimal(value)
        bad = value.isNotNull() & (value != "") & ~ok
        checks.append(F.struct(F.lit(name).alias("column_name"), bad.alias("bad")))
    exploded = good.select("file_name", "line_no", F.inline(F.array(*checks))).where("bad")
    return exploded.groupBy("file_name", "column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("bad_count"), F.min("line_no").cast("int").alias("first_bad_line")
    )


def bronze_rows(good: DataFrame, rejected_files: DataFrame, ingested_at: Column) -> DataFrame:
    """Well-formed lines of accepted files mapped by header name onto the bronze schema."""
    accepted = good.join(rejected_files.select("file_name").distinct(), "file_name", "left_anti")
    cols = []
    for name, dtype in BRONZE_COLUMNS.items():
        value = field_of(name)
        value = F.when(value != "", value)
        if dtype != "string":
            value = F.trim(value).try_cast(dtype)
        cols.append(value.alias(name))
    return accepted.select("file_name", F.col("line_no").cast("int"), *cols, ingested_at.alias("ingested_at"))


def infer_types(parsed: DataFrame) -> DataFrame:
    """Per file and header position, the narrowest type all non-empty fields fit."""
    good = well_formed(parsed)
    cells = good.select("file_name", F.posexplode("fields").alias("pos", "v")).where(F.col("v") != "")
    v = F.col("v")
    timestamp_text = v.rlike(LOCAL_TIMESTAMP_PATTERN) & (
        F.date_format(F.try_to_timestamp(v, F.lit("yyyy-MM-dd'T'HH:mm:ss")), "yyyy-MM-dd'T'HH:mm:ss") == v
    )
    flags = cells.groupBy("file_name", "pos").agg(
        F.bool_and(is_integer(v, 32)).alias("i32"),
        F.bool_and(is_integer(v, 64)).alias("i64"),
        F.bool_and(is_decimal(v)).alias("dec"),
        F.bool_and(parse_iso_date(v).isNotNull()).alias("date"),
        F.bool_and(parse_iso_date(v).isNotNull() | timestamp_text).alias("ts"),
        F.bool_or(timestamp_text).alias("has_time"),
        F.bool_and(F.lower(v).isin("true", "false")).alias("bool"),
    )
    dtype = (
        F.when(F.col("i32"), "int")
        .when(F.col("i64"), "bigint")
        .when(F.col("dec"), "double")
        .when(F.col("date"), "date")
        .when(F.col("ts") & F.col("has_time"), "timestamp")
        .when(F.col("bool"), "boolean")
        .otherwise("string")
    )
    headers = parsed.where(F.col("line_no") == 1).select(
        "file_name", F.posexplode("header").alias("pos", "column_name")
    )
    return headers.join(flags, ["file_name", "pos"], "left").select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "column_name",
        F.coalesce(dtype, F.lit("string")).alias("data_type"),
    )


def merged_schema(parsed: DataFrame, rejected_files: DataFrame) -> DataFrame:
    """One row per header column name of accepted files, in order of first appearance."""
    headers = (
        parsed.where(F.col("line_no") == 1)
        .join(rejected_files.select("file_name").distinct(), "file_name", "left_anti")
        .select("file_name", F.posexplode("header").alias("pos", "column_name"))
    )
    names = headers.groupBy("column_name").agg(
        F.min(F.struct("file_name", "pos")).alias("first"),
        F.countDistinct("file_name").cast("bigint").alias("file_count"),
    )
    # One row per distinct column name: a small, bounded set, so a global order is cheap.
    order = Window.orderBy(F.col("first.file_name"), F.col("first.pos"))
    types = F.create_map(*[x for k, t in BRONZE_COLUMNS.items() for x in (F.lit(k), F.lit(t))])
    return names.select(
        "column_name",
        F.row_number().over(order).cast("int").alias("position"),
        "file_count",
        F.coalesce(types[F.col("column_name")], F.lit("string")).alias("data_type"),
    )
