"""Auditing replicas of web archives with Merkle trees.

The records of an archive file are hashed. A tree over them has a node for each range of
offsets, whose hash covers what lies in the range in order; wider ranges hash the nodes below
them, and the root covers the file. Two replicas agree where their hashes agree, so an audit
compares roots and goes down only where they differ, to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from strata.llm.inputs import read_table, stored

#: Bytes that a lowest node covers, and nodes below each higher node.
RANGE_BYTES, FANOUT = 1 << 16, 16
#: Levels above the lowest one; the root of a file covers all nodes of the highest.
LEVELS = 3


def warc_records(pages: DataFrame, pages_per_file: int = 1000) -> DataFrame:
    """Pages (page_id, url, html) as records of WARC files: file, offset, length, record.

    Each page becomes one response record; a null url or page counts as empty. Files take pages by
    page_id, those without one by the hash of their content. Within a file, records follow
    each other by page_id, url and page, so repeated rows become repeated records.
    """
    body = F.coalesce("html", F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    number = F.coalesce(F.floor(F.col("page_id") / pages_per_file), -1 - F.pmod(F.xxhash64("url", "html"), F.lit(1 << 20)))
    rows = pages.select(
        F.format_string("pages-%d.warc", number).alias("file"), "page_id", "url", "html",
        F.concat(head, body, F.lit("\r\n\r\n")).cast("binary").alias("record"),
    ).withColumn("length", F.octet_length("record").cast("long"))
    before = Window.partitionBy("file").orderBy("page_id", "url", "html").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("file", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length", "record")


def record_hashes(records: DataFrame) -> DataFrame:
    """file, offset, length and sha256 of each record (file, offset, length, record).

    Null bytes count as none, a null file name as an empty one, a null offset or length as -1.
    """
    return records.select(
        F.coalesce("file", F.lit("")).alias("file"),
        *(F.coalesce(F.col(c).cast("long"), F.lit(-1)).alias(c) for c in ("offset", "length")),
        F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("sha256"),
    )


def tree_level(below: DataFrame, level: int) -> DataFrame:
    """Hashes of the ranges of one level (file, node, sha256), from records for level 0, else from the level below."""
    place = ["offset", "length"] if level == 0 else ["node"]
    node = F.floor(F.col(place[0]) / (RANGE_BYTES if level == 0 else FANOUT))
    parts = F.array_sort(F.collect_list(F.struct(*place, "sha256")))  # those of one range only
    line = F.transform(parts, lambda p: F.concat_ws(" ", *(p[c].cast("string") for c in (*place, "sha256"))))
    keys = [F.col("file"), node.alias("node")] if level <= LEVELS else [F.col("file")]
    return below.groupBy(*keys).agg(F.sha2(F.array_join(line, "\n"), 256).alias("sha256"))


def merkle_tree(hashes: DataFrame) -> list[DataFrame]:
    """Levels of the trees over all files, from the lowest ranges to the roots (file, sha256), each stored once."""
    levels = [stored(tree_level(hashes, 0), "tree-level")]
    for level in range(1, LEVELS + 2):
        levels.append(stored(tree_level(levels[-1], level), "tree-level"))
    return levels


def differing(ours: DataFrame, theirs: DataFrame, keys: list[str], branches: DataFrame | None) -> DataFrame:
    """Nodes or records within the given branches whose hashes differ, or that one side lacks."""
    if branches is not None:
        on = [c for c in ("file", "node", "above") if c in branches.columns and c in ours.columns]
        ours, theirs = (x.join(branches.select(*on), on, "left_semi") for x in (ours, theirs))
    theirs = theirs.select(*keys, F.col("sha256").alias("replica_sha256"))
    both = ours.select(*keys, "sha256").join(theirs, keys, "full_outer")
    return both.filter(~F.col("sha256").eqNullSafe(F.col("replica_sha256")))


def audit(records: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which a replica of archive files differs from the original.

    Both sides have file, offset, length and record. Returns file, offset, length, both hashes and
    fault: `corrupt` (other bytes), `missing` (not in the replica) or `added`. Equal copies, empty
    tables included, give no row. Of records with the same place, each copy is compared. Extra
    columns are ignored; nulls are read as record_hashes says.
    """
    sides = [stored(record_hashes(x), "record-hashes") for x in (records, replica)]
    ours, theirs = map(merkle_tree, sides)
    branches = differing(ours[-1], theirs[-1], ["file"], None)
    for level in range(LEVELS, -1, -1):
        if level < LEVELS:
            branches = branches.select("file", F.col("node").alias("above"))
        above = F.floor(F.col("node") / FANOUT)
        branches = stored(differing(*(x[level].withColumn("above", above) for x in (ours, theirs)), ["file", "node"], branches), "branches")
    copy = F.row_number().over(Window.partitionBy("file", "offset", "length").orderBy("sha256"))
    sides = [x.withColumns({"node": F.floor(F.col("offset") / RANGE_BYTES), "copy": copy}) for x in sides]
    found = differing(*sides, ["file", "offset", "length", "copy"], branches.select("file", "node")).drop("copy")
    fault = F.when(F.col("replica_sha256").isNull(), "missing").when(F.col("sha256").isNull(), "added").otherwise("corrupt")
    return found.withColumn("fault", fault)
