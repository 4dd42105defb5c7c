"""CSV files on storage, read with Spark's CSV source.

Files of one folder may differ in their columns: each has a header line, and columns are matched
by name. Records may span lines, since quoted fields can hold line breaks, so one task reads a
file as a whole.
"""

from __future__ import annotations

import csv
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: How numbers are written, by type. Leading zeros are none, so that codes like 007 stay text.
NUMBERS = {
    "bigint": r"^-?(0|[1-9][0-9]*)$",
    "double": r"^(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|-?Infinity)$",
}
#: Columns that a file may have at most.
MOST_COLUMNS = 64


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read CSV files with a header line.

    Without a schema, column types are inferred from the values, which costs
    an extra pass over the files; pass a schema for large inputs or for ids
    with leading zeros. Quoted fields may hold commas and doubled quotes.
    """
    reader = spark.read.option("header", "true").option("quote", '"').option("escape", '"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def stamp_ingestion(df: DataFrame, at: datetime, column: str = "ingested_at") -> DataFrame:
    """Stamp every row with the load time of its ingestion."""
    return df.withColumn(column, F.lit(at))


def _records(spark: SparkSession, folder: str, width: int) -> DataFrame:
    """(file, c0, c1...): every record of a folder, header lines too, as text cells by position."""
    names = [f"c{i}" for i in range(width)]
    reader = spark.read.schema(", ".join(f"{n} STRING" for n in names))
    reader = reader.options(multiLine=True, quote='"', escape='"', lineSep="\n", encoding="UTF-8", recursiveFileLookup=True)
    return reader.csv(folder).select(F.col("_metadata.file_path").alias("file"), *(F.nullif(n, F.lit("")).alias(n) for n in names))


def _headers(spark: SparkSession, folder: str) -> dict[tuple, list[str]]:
    """The files of a folder by their first record: its cells, None where empty."""
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(folder)
    starts = lines.where("_metadata.file_block_start = 0 AND value != ''").select(F.col("_metadata.file_path").alias("file"), "value")
    # A file's lines keep their order, so its header is the one with the smallest number.
    first = starts.withColumn("at", F.monotonically_increasing_id()).groupBy("file").agg(F.min_by("value", "at").alias("line")).collect()
    cells = {r["file"]: next(csv.reader([r["line"]])) for r in first}
    if any(r["line"].count('"') % 2 for r in first):
        # A name that holds a line break: whole records tell where it ends.
        every = _records(spark, folder, MOST_COLUMNS + 1).withColumn("at", F.monotonically_increasing_id())
        record = F.array(*(f"c{i}" for i in range(MOST_COLUMNS + 1)))
        cells = dict(every.groupBy("file").agg(F.min_by(record, "at")).collect())
    kinds: dict[tuple, list[str]] = {}
    for file, row in cells.items():
        row = [(cell or "").removeprefix("\ufeff") or None for cell in row]
        while row and row[-1] is None:
            row.pop()
        kinds.setdefault(tuple(row), []).append(file)
    return kinds


def read_folder(spark: SparkSession, folder: str, text: tuple = ()) -> DataFrame:
    """All records of a folder's CSV files, with columns matched by their header names.

    A column whose values are all whole numbers becomes BIGINT, one whose values are all numbers
    DOUBLE, any other stays text, exactly as written. Columns named in ``text`` stay text
    whatever they hold. Empty fields, and columns that a file lacks, are NULL. Columns stand in
    the order of the headers; one that only some files have comes after the columns it follows
    there. A header line that occurs again within its file is no record. A folder without a
    header line is an error.

    Files with the same header are read together, exactly as wide as it is: the reader is slow on
    records of another width. What reaches the driver is one header for each file.
    """
    kinds = _headers(spark, folder)
    places: dict[str, int] = {}
    for header in kinds:
        for place, name in enumerate(header):
            if name:
                places[name] = max(place, places.get(name, 0))
    if not places:
        raise ValueError(f"no CSV file with a header line in {folder}")
    if max(places.values()) >= MOST_COLUMNS:
        raise ValueError(f"a CSV file in {folder} has more than {MOST_COLUMNS} columns")
    names = sorted(places, key=lambda n: (places[n], n))
    open_types = [n for n in names if n not in text]
    parts = []
    for header, files in sorted(kinds.items(), key=str):
        cells = [F.regexp_replace("c0", r"^\x{FEFF}", ""), *(F.col(f"c{i}") for i in range(1, len(header)))]
        again = reduce(Column.__and__, (cell.eqNullSafe(F.lit(name)) for cell, name in zip(cells, header)), F.lit(True))
        records = _records(spark, folder, max(len(header), 1)).where(F.col("file").isin(files) & ~again)
        parts.append(records.select(*((F.col(f"c{header.index(n)}") if n in header else F.lit(None).cast("string")).alias(n) for n in names)))
    named = reduce(DataFrame.unionByName, parts)

    def holds(name: str, number: str, pattern: str) -> Column:
        cell = F.col(f"`{name}`")
        return F.bool_and(F.when(cell.isNotNull(), cell.rlike(pattern) & cell.try_cast(number).isNotNull()))

    tests = [F.array_compact(F.array(*(F.when(holds(n, t, p), F.lit(t)) for t, p in NUMBERS.items()))) for n in open_types]
    found = dict(zip(open_types, named.agg(*tests).collect()[0])) if tests else {}
    return named.select(*(F.col(f"`{n}`").cast((found.get(n) or ["string"])[0]).alias(n) for n in names))
