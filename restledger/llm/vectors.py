"""Integer vectors from an embedding column, shared by the vector operators here."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest magnitude of a component after scaling. Sums of squares or products of
# up to 4,096 such components, transformed or not, stay within 64 bits.
LARGEST = 2**23
# Packs of queries that one task holds while blocks of vectors pass by.
PACKS = 16


def usable(embedding: str = "embedding") -> Column:
    """Whether a vector has components, all of them finite numbers."""
    fine = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(embedding) > 0) & fine, F.lit(False))


def scaled(scale: int, embedding: str = "embedding") -> Column:
    """``floor(scale * x)`` of every component, in double precision. A component
    beyond ``LARGEST`` stops the job, as its results could not be exact."""

    def whole(x):
        y = F.floor(x.cast("double") * scale)
        return F.when(F.abs(y) <= LARGEST, y.cast("long")).otherwise(
            F.raise_error(F.lit(f"an embedding has a component beyond {LARGEST // scale}")).cast("long")
        )

    return F.transform(embedding, whole)


def by_length(vectors) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """An Arrow list column as, per vector length, its row numbers and a matrix."""
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    first = np.concatenate([[0], np.cumsum(lengths)])
    rows = {int(n): np.flatnonzero(lengths == n) for n in np.unique(lengths)}
    return {n: (r, flat[first[r][:, None] + np.arange(n)]) for n, r in rows.items()}


def met(blocks: DataFrame, packs: DataFrame, n_packs: int) -> DataFrame:
    """Every block of vectors beside every pack of queries of the same ``dims``.

    Each task takes some blocks and at most about ``PACKS`` packs, so the memory of
    a task does not grow with either side, and no side is sent whole to the
    driver or to every executor.
    """
    groups = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartition(groups).join(packs.repartition(n_packs // PACKS + 1).hint("shuffle_replicate_nl"), "dims")


def rows_of(batches):
    """The rows of Arrow batches as dictionaries, turned into Python values one at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]
