"""Hard negatives: rows of another label that score almost as high as a true match.

Scores are exact integer inner products, found by table look-up (the method of
the Four Russians). An anchor's components are taken in groups of eight, and
the sums of all 256 subsets of a group are put in a table. A candidate stores,
for each bit of its components, which components of the group have that bit
set: one byte, which is the index of the subset to add. A score is the sum of
these look-ups, each shifted by its bit.

Candidates are packed into blocks with their bytes. Every block of anchors
meets every block of candidates once, spread over the cluster, and what leaves
a task is a few rows per anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restledger.llm.tables import saved
from restledger.llm.vectors import by_length, met, rows_of, scaled, usable

GROUP = 8
BLOCK, ANCHOR_BLOCK = 4096, 256
# Candidates scored at a time, so that the sums stay in the processor's cache.
STEP = 128
POSITIVES, NEGATIVES, LEAST_PERCENT, SCALE = 5, 5, 80, 256

BLOCKS = "dims int, ids binary, labels binary, low long, planes binary"
_WEIGHTS = 1 << np.arange(GROUP)


def bit_planes(vectors: np.ndarray) -> tuple[int, np.ndarray]:
    """The smallest component, and for each bit of the components' distance from
    it the packed bytes of each group: (bit, group, vector)."""
    n, dims = vectors.shape
    low = int(vectors.min())
    above = np.zeros((n, -(-dims // GROUP) * GROUP), np.int64)
    above[:, :dims] = vectors - low
    bits = max(1, int(above.max()).bit_length())
    groups = above.reshape(n, -1, GROUP)
    return low, np.stack([((groups >> b & 1) @ _WEIGHTS).T.astype(np.uint8) for b in range(bits)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of all subsets of each group of eight components: (group, subset, anchor)."""
    n, dims = anchors.shape
    padded = np.zeros((n, -(-dims // GROUP) * GROUP), anchors.dtype)
    padded[:, :dims] = anchors
    sums = np.zeros((padded.shape[1] // GROUP, 1, n), anchors.dtype)
    for component in padded.reshape(n, -1, GROUP).transpose(2, 1, 0):
        sums = np.concatenate([sums, sums + component[:, None]], axis=1)
    return sums


def scores(anchors: np.ndarray, low: int, planes: np.ndarray) -> np.ndarray:
    """Inner products of every anchor with all vectors behind ``planes``: (anchor, vector)."""
    n = planes.shape[2]
    # Half the width is twice as fast, where no sum can outgrow it.
    narrow = int(np.abs(anchors).sum(axis=1).max()) << len(planes) < 2**31
    tables = subset_sums(anchors.astype(np.int32 if narrow else np.int64))
    found = np.empty((len(anchors), n), np.int64)
    for a in range(0, n, STEP):
        part = planes[:, :, a : a + STEP]
        total = np.zeros((part.shape[2], len(anchors)), tables.dtype)
        looked_up = np.empty_like(total)
        for plane in part[::-1]:
            total <<= 1
            for table, subset in zip(tables, plane):
                total += np.take(table, subset, axis=0, out=looked_up, mode="clip")
        found[:, a : a + STEP] = total.T
    return found + low * anchors.sum(axis=1)[:, None]


def _pack(batches):
    """Rows (vec_id, label, vector) to blocks of candidates of one length."""
    held: dict[int, list] = {}

    def block(dims):
        ids, labels, vectors = (np.concatenate(c) for c in zip(*held.pop(dims)))
        low, planes = bit_planes(vectors)
        values = [(dims, pa.int32()), (ids.tobytes(), pa.binary()), (labels.tobytes(), pa.binary()), (low, pa.int64()), (planes.tobytes(), pa.binary())]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in values], ["dims", "ids", "labels", "low", "planes"])

    for batch in batches:
        ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
        for dims, (rows, vectors) in by_length(batch.column("vector")).items():
            for a in range(0, len(rows), BLOCK):
                part = slice(a, a + BLOCK)
                held.setdefault(dims, []).append((ids[rows[part]], labels[rows[part]], vectors[part]))
                if sum(len(h[0]) for h in held[dims]) >= BLOCK:
                    yield block(dims)
    for dims in list(held):
        yield block(dims)


def _best(ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(score) > k:
        least = np.partition(score, len(score) - k)[len(score) - k]
        rows = np.flatnonzero(score >= least)
    else:
        rows = np.arange(len(score))
    return rows[np.lexsort((ids[rows], -score[rows]))[:k]]


def _meet(batches):
    """Each anchor with each block it meets: the anchor, the block's ids, whether
    their labels equal the anchor's, and their scores."""
    for row in rows_of(batches):
        ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
        planes = np.frombuffer(row["planes"], np.uint8).reshape(-1, -(-row["dims"] // GROUP), len(ids))
        found = scores(np.array([anchor["vector"] for anchor in row["anchors"]], np.int64), row["low"], planes)
        for anchor, score in zip(row["anchors"], found):
            yield anchor, ids, labels == anchor["label"], score


def _positives(k: int):
    def search(batches):
        for anchor, ids, same, score in _meet(batches):
            rows = np.flatnonzero(same & (ids != anchor["vec_id"]))
            found = score[rows]
            best = _best(ids[rows], found, k)
            values = [np.full(len(best), anchor["vec_id"]), ids[rows[best]], found[best]]
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in values], ["anchor_id", "positive_id", "positive_score"])

    return search


def _negatives(k: int, least_percent: int):
    def search(batches):
        for anchor, ids, same, score in _meet(batches):
            rows = np.flatnonzero(~same)
            found = score[rows]
            out = []
            for positive in anchor["positives"]:
                limit = positive["positive_score"]
                near = np.flatnonzero((found * 100 >= least_percent * limit) & (found <= limit))
                best = near[_best(ids[rows[near]], found[near], k)]
                fixed = [np.full(len(best), v) for v in (anchor["vec_id"], positive["positive_id"], limit)]
                out.append([*fixed, ids[rows[best]], found[best]])
            values = [np.concatenate(c) for c in zip(*out)]
            names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in values], names)

    return search


def _first(found: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
    """The ``k`` best rows of each key with their rank from 1."""
    best = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    scale: int = SCALE,
) -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same label,
    the best ``negatives`` rows of other labels that score no more than the
    positive, and at least ``least_percent`` percent of it.

    ``vectors`` and ``anchors`` have vec_id, embedding and label. A score is the
    inner product of the components turned into ``floor(scale * x)``; higher ones
    come first, ties go to the smaller vec_id. Returns anchor_id, positive_id,
    rank from 1, negative_id, positive_score, negative_score.

    Rows with a null vec_id or label, or a vector that is null, empty or holds a
    null or non-finite component, take no part. Repeated rows count once, and a
    row with the anchor's vec_id is never its positive. Only vectors of equal
    length are compared. An anchor without positives or negatives gives no rows,
    as do empty tables. Other columns are ignored.
    """

    def whole(df: DataFrame) -> DataFrame:
        kept = df.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable())
        return kept.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), scaled(scale).alias("vector")).distinct()

    blocks = saved(whole(vectors).mapInArrow(_pack, BLOCKS), "candidate-blocks")
    asked = saved(whole(anchors).withColumn("dims", F.size("vector")), "anchors")
    parts = asked.count() // ANCHOR_BLOCK + 1

    def meet(rows: DataFrame) -> DataFrame:
        packed = rows.groupBy("dims", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part")).agg(
            F.collect_list(F.struct(*[c for c in rows.columns if c != "dims"])).alias("anchors")
        )
        return met(blocks, packed.drop("part"), parts)

    same = meet(asked).mapInArrow(_positives(positives), "anchor_id long, positive_id long, positive_score long")
    same = saved(_first(same, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")
    theirs = same.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = meet(asked.join(theirs, "vec_id")).mapInArrow(
        _negatives(negatives, least_percent),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
