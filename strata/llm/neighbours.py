"""Approximate nearest neighbours by collision counting.

Vectors are projected onto random lines, one sorted array for each line. A search opens a window
around the query's own place on every line and widens all windows step by step (virtual
rehashing). Vectors that lie inside the windows of enough lines are measured exactly.
Vectors are indexed in blocks of bounded size; a query searches every block, and the best of
all blocks are its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.inputs import read_table, stored

#: Random lines, and on how many of them a vector must be near the query to be measured.
LINES, COLLISIONS = 96, 78
#: Windows start at this share of a line's spread and widen by this factor.
FIRST_WIDTH, WIDENING = 0.7, 1.2
#: They widen until this share of a block can be measured, and 100 vectors at least.
MEASURED = 0.1
#: Vectors in a block, and queries searched together.
BLOCK_ROWS, QUERY_ROWS = 16_384, 2_048


def lengths(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Euclidean distances to a query; those whose squares leave the range of doubles are taken at a smaller scale."""
    with np.errstate(over="ignore"):
        found = np.sqrt(((vectors - query) ** 2).sum(axis=1))
        far = ~np.isfinite(found)
        if far.any():
            small = 2.0**-600
            found[far] = np.sqrt(((vectors[far] * small - query * small) ** 2).sum(axis=1)) / small
    return found


class Block:
    """The sorted projections of one block's vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        self.lines = np.random.default_rng(7).standard_normal((vectors.shape[1], LINES))
        # A power of two keeps sums of huge entries finite and changes no digit.
        self.scale = 2.0 ** -max(0, np.frexp(np.abs(self.vectors).max())[1])
        places = self.vectors * self.scale @ self.lines
        self.order = np.argsort(places, axis=0, kind="stable").T.copy()
        self.places = np.take_along_axis(places.T, self.order, axis=1)
        self.spread = float(places.std()) or 1.0

    def near(self, place: np.ndarray, wanted: int) -> np.ndarray:
        """Rows that collide with the query on enough lines, widening until there are `wanted`."""
        if wanted >= len(self.ids):
            return np.arange(len(self.ids))
        # A query beyond the end of a line is as near to the line's vectors as the end is, in order.
        place = np.clip(place, self.places[:, 0], self.places[:, -1])
        hits = np.zeros(len(self.ids), np.int64)
        low = high = np.array([np.searchsorted(v, p) for v, p in zip(self.places, place)])
        width = FIRST_WIDTH * self.spread
        while True:
            left = [np.searchsorted(v, p - width) for v, p in zip(self.places, place)]
            right = [np.searchsorted(v, p + width, "right") for v, p in zip(self.places, place)]
            new = [o[a:b] for o, a, b in zip(self.order, left, low)] + [o[a:b] for o, a, b in zip(self.order, high, right)]
            hits += np.bincount(np.concatenate(new), minlength=len(hits))
            low, high = np.minimum(low, left), np.maximum(high, right)
            found = np.flatnonzero(hits >= COLLISIONS)
            if len(found) >= wanted:
                return found
            width *= WIDENING

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k nearest found and their distances, ties by id; never the query's own row."""
        with np.errstate(over="ignore", invalid="ignore"):
            place = np.nan_to_num(query * self.scale @ self.lines)
        rows = self.near(place, k + 1 + max(100, int(MEASURED * len(self.ids))))
        rows = rows[self.ids[rows] != query_id]
        distance = lengths(self.vectors[rows], query)
        best = np.lexsort((self.ids[rows], distance))[:k]
        return self.ids[rows][best], distance[best]


def searchable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is not null, not zero and finite throughout, as vec_id and embedding."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    return vectors.filter(F.col("vec_id").isNotNull() & usable).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))


def in_blocks(vectors: DataFrame, rows: int, total: int) -> DataFrame:
    """Gather vectors of equal length into blocks of about `rows`: dims, block, and arrays of ids and vectors."""
    block = F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.lit(max(1, -(-total // rows))))
    held = vectors.groupBy(F.size("embedding").alias("dims"), block.alias("block"))
    return held.agg(F.collect_list(F.struct("vec_id", "embedding")).alias("rows"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k nearest vectors of every query row, by Euclidean distance.

    vectors has vec_id and embedding; is_query is a condition on vec_id. Returns query_id, rank (from 1),
    vec_id and score (the distance, in double precision), ties by smaller vec_id. Vectors that are null, zero
    or hold nulls or values that are not finite take no part, nor do rows without vec_id.
    Vectors of another length than the query's are no candidates. Rows repeated under another
    vec_id are candidates; rows that repeat the query's vec_id are not.
    """
    usable = stored(searchable(vectors), "vectors")
    total = usable.count()
    blocks = in_blocks(usable, BLOCK_ROWS, total)
    queries = in_blocks(usable.filter(is_query), QUERY_ROWS, -(-total // 100))
    every = F.sequence(F.lit(0).cast("long"), F.lit(max(1, -(-total // BLOCK_ROWS)) - 1).cast("long"))
    queries = queries.select("dims", F.col("rows").alias("queries"), F.explode(every).alias("block"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, queries in zip(batch["rows"], batch["queries"]):
                block = Block(np.array([r["vec_id"] for r in rows]), np.stack([r["embedding"] for r in rows]))
                for q in queries:
                    ids, distance = block.search(q["vec_id"], np.asarray(q["embedding"]), k)
                    yield pd.DataFrame({"query_id": q["vec_id"], "vec_id": ids, "score": distance})

    found = blocks.join(queries, ["dims", "block"]).select("rows", "queries").mapInPandas(run, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.distinct().withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def hundredth_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
