"""Exact nearest vectors by inner product, with vector-approximation files.

The approximation of a vector names each component's cell, in one byte. Cells
are packed into blocks, apart from the exact vectors. A search has two phases:

1. Every block of queries meets every block of cells once, spread over the
   cluster. The cells bound each score from below and above, and a block passes
   on only the rows that may still be among its best k.
2. Exact vectors are fetched for those rows alone: first for the k with the
   highest lower bounds. Their worst exact score is a limit that the k-th result
   cannot miss, so only rows whose upper bound reaches it are fetched after them.

Results are exact whatever the data; bounds decide only how much is read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restledger.llm.tables import saved
from restledger.llm.vectors import by_length, met, rows_of, scaled, usable

BLOCK, QUERY_BLOCK = 4096, 256
CELLS = 256

BLOCKS = "dims int, ids binary, places binary, low binary, width binary, cells binary"


def approximation(exact: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells of integer vectors: component c of a vector lies in
    ``low[c] + cell * width[c]`` and the ``width[c] - 1`` integers after it."""
    low = exact.min(axis=0)
    width = (exact.max(axis=0) - low) // CELLS + 1
    return low, width, ((exact - low) // width).astype(np.uint8)


def score_bounds(queries: np.ndarray, low: np.ndarray, width: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of every query's score with every vector behind ``cells``."""
    queries = queries.astype(np.float64)
    corner = queries @ (low + cells * width).T.astype(np.float64)
    # Covers what rounding can add up to in sums of large products.
    rounding = np.abs(queries).sum(axis=1) * (np.abs(low) + CELLS * width).max() * 2.0**-40
    lower = np.minimum(queries, 0) @ (width - 1) - rounding
    upper = np.maximum(queries, 0) @ (width - 1) + rounding
    return corner + lower[:, None], corner + upper[:, None]


def _pack(batches):
    """Rows (place, vec_id, vector) to blocks of cells of one vector length."""
    held: dict[int, list] = {}

    def block(dims):
        ids, places, vectors = (np.concatenate(c) for c in zip(*held.pop(dims)))
        values = [ids, places, *approximation(vectors)]
        columns = [pa.array([dims], pa.int32()), *(pa.array([v.tobytes()], pa.binary()) for v in values)]
        return pa.RecordBatch.from_arrays(columns, ["dims", "ids", "places", "low", "width", "cells"])

    for batch in batches:
        ids, places = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "place"))
        for dims, (rows, vectors) in by_length(batch.column("vector")).items():
            for a in range(0, len(rows), BLOCK):
                part = slice(a, a + BLOCK)
                held.setdefault(dims, []).append((ids[rows[part]], places[rows[part]], vectors[part]))
                if sum(len(h[0]) for h in held[dims]) >= BLOCK:
                    yield block(dims)
    for dims in list(held):
        yield block(dims)


def _scan(k: int):
    """Per query and block, the rows that may be among the block's best ``k``."""

    def scan(batches):
        for row in rows_of(batches):
            ids, places, low, width = (np.frombuffer(row[c], np.int64) for c in ("ids", "places", "low", "width"))
            cells = np.frombuffer(row["cells"], np.uint8).reshape(len(ids), -1)
            lower, upper = score_bounds(np.array([q["vector"] for q in row["queries"]]), low, width, cells)
            out = []
            for q, query in enumerate(row["queries"]):
                rows = np.flatnonzero(ids != query["vec_id"])
                if len(rows) > k:
                    sure = np.partition(lower[q, rows], len(rows) - k)[len(rows) - k]
                    rows = rows[upper[q, rows] >= sure]
                out.append((np.full(len(rows), query["place"]), places[rows], lower[q, rows], upper[q, rows]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query", "place", "lower", "upper"])

    return scan


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` best matches of each query among ``vectors`` (both vec_id,
    embedding), by inner product of the components turned into ``floor(scale * x)``.

    Returns query_id, rank from 1, vec_id, score; ties go to the smaller vec_id
    and a row with the query's own vec_id is no match. Repeated rows count once.
    Vectors that are null, empty or hold a null or non-finite component take no
    part, nor does a null vec_id; only vectors of equal length are compared.
    Other columns are ignored.
    """

    def whole(df: DataFrame) -> DataFrame:
        kept = df.where(F.col("vec_id").isNotNull() & usable())
        return kept.select(F.col("vec_id").cast("long"), scaled(scale).alias("vector")).distinct()

    def placed(df: DataFrame, name: str) -> DataFrame:
        return saved(df.select(F.monotonically_increasing_id().alias("place"), "vec_id", "vector"), name)

    # Of equal vectors only the k + 1 smallest ids can matter, one of them being
    # the query's own. A very common vector is cut to those before the shuffle.
    equal = Window.partitionBy("vector").orderBy("vec_id")
    exact = placed(whole(vectors).withColumn("n", F.row_number().over(equal)).where(F.col("n") <= k + 1), "exact-vectors")
    asked = placed(whole(queries), "query-vectors")

    blocks = exact.mapInArrow(_pack, BLOCKS)
    parts = asked.count() // QUERY_BLOCK + 1
    part = F.pmod(F.xxhash64("place"), F.lit(parts))
    packed = asked.groupBy(F.size("vector").alias("dims"), part.alias("part")).agg(F.collect_list(F.struct("place", "vec_id", "vector")).alias("queries"))
    bounds = saved(
        met(blocks, packed.drop("part"), parts).mapInArrow(_scan(k), "query long, place long, lower double, upper double"), "score-bounds"
    )

    def scored(rows: DataFrame) -> DataFrame:
        """Exact scores of the given rows of ``bounds``."""
        asking = asked.select(F.col("place").alias("query"), F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"))
        product = F.aggregate(F.zip_with("asked", "vector", lambda a, b: a * b), F.lit(0).cast("long"), lambda total, x: total + x)
        return rows.select("query", "place").join(exact, "place").join(asking, "query").select("query", "query_id", "vec_id", product.alias("score"))

    surest = Window.partitionBy("query").orderBy(F.desc("lower"), "place")
    first = bounds.withColumn("n", F.row_number().over(surest)).where(F.col("n") <= k)
    limit = scored(first).groupBy("query").agg(F.min("score").alias("limit"))
    found = scored(bounds.join(limit, "query").where("upper >= limit"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))
