"""Compressing vectors to short codes, with exact integer arithmetic.

Vectors are cut into parts, and each part becomes the number of the nearest
entry in a small codebook of its position. Codebooks are fitted over the whole
table in a fixed number of rounds.

The nearest entry is found through an integer Walsh-Hadamard transform. It
keeps squared distances, up to a known factor, and gathers most of a smooth
part's energy in the coordinates of low sequency (few changes of sign). Squared
differences are summed in that order; an entry whose sum has passed the full
distance of another one can no longer be nearest and is dropped. No step uses
floating point, so ties and results are the same everywhere.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restledger.llm.tables import saved
from restledger.llm.vectors import by_length, scaled, usable

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096

CODED = "code string, error long"


def sequency_order(size: int) -> np.ndarray:
    """Rows of the Hadamard matrix of a power of two, by number of sign changes."""
    rows = _butterfly(np.eye(size, dtype=np.int64))
    return np.argsort((rows[:, 1:] != rows[:, :-1]).sum(axis=1), kind="stable")


def _butterfly(x: np.ndarray) -> np.ndarray:
    """Hadamard transform of each row by sums and differences."""
    n, size = x.shape
    half = 1
    while half < size:
        pairs = x.reshape(n, size // (2 * half), 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
        half *= 2
    return x


def transform(parts: np.ndarray) -> np.ndarray:
    """Rows padded with zeros to a power of two and transformed, in sequency
    order. Squared distances grow by the padded length."""
    size = 1 << max(0, parts.shape[1] - 1).bit_length()
    padded = np.zeros((len(parts), size), np.int64)
    padded[:, : parts.shape[1]] = parts
    return _butterfly(padded)[:, sequency_order(size)]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts``, the nearest row of ``entries`` (ties to the
    first) and its squared distance."""
    points, centres = transform(parts), transform(entries)
    size = points.shape[1]
    seen = max(1, size // 4)
    partial = ((points[:, None, :seen] - centres[None, :, :seen]) ** 2).sum(axis=2)
    # The entry nearest so far sets the bound: its full distance.
    bound = ((points - centres[partial.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(partial <= bound[:, None])
    distance = partial[row, entry]
    while seen < size:
        more = slice(seen, min(size, 2 * seen))
        distance = distance + ((points[row, more] - centres[entry, more]) ** 2).sum(axis=1)
        left = distance <= bound[row]
        row, entry, distance = row[left], entry[left], distance[left]
        seen = more.stop
    order = np.lexsort((entry, distance, row))
    first = order[np.unique(row[order], return_index=True)[1]]
    return entry[first], distance[first] // size


def _split(vectors: np.ndarray, parts: int) -> np.ndarray:
    """(vector, part, component); the last part is padded with zeros where the
    length is no multiple of ``parts``."""
    width = -(-vectors.shape[1] // parts)
    padded = np.zeros((len(vectors), width * parts), np.int64)
    padded[:, : vectors.shape[1]] = vectors
    return padded.reshape(len(vectors), parts, width)


def _sums(books: np.ndarray, parts: int):
    """Per task, the count and component sums of the parts nearest to each entry."""
    places, entries, width = books.shape

    def add(batches):
        total = np.zeros((places, entries, width + 1), np.int64)
        for batch in batches:
            for _, vectors in by_length(batch.column("vector")).values():
                for place, part in enumerate(_split(vectors, parts).transpose(1, 0, 2)):
                    entry, _ = nearest(part, books[place])
                    np.add.at(total[place], entry, np.column_stack([part, np.ones(len(part), np.int64)]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["slot", "total"])

    return add


def _encode(books: np.ndarray, parts: int):
    def encode(batches):
        for batch in batches:
            codes, errors = np.zeros((batch.num_rows, parts), np.uint8), np.zeros(batch.num_rows, np.int64)
            for rows, vectors in by_length(batch.column("vector")).values():
                for place, part in enumerate(_split(vectors, parts).transpose(1, 0, 2)):
                    codes[rows, place], distance = nearest(part, books[place])
                    errors[rows] += distance
            columns = [c for c in batch.schema.names if c != "vector"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in columns] + [pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors)],
                columns + ["code", "error"],
            )

    return encode


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) for integer vectors (vec_id, vector).

    They start as the parts of the ``entries`` smallest vec_ids. Each round
    assigns every part to its nearest entry and moves entries to the floor of
    their parts' mean; entries without parts stay. Each task sends the driver's
    aggregation one total per component, so what is collected has the size of
    the codebooks, whatever the table's.
    """
    first = vectors.orderBy("vec_id", "vector").limit(entries).collect()
    books = np.ascontiguousarray(_split(np.array([r.vector for r in first], np.int64), parts).transpose(1, 0, 2))
    for _ in range(rounds):
        sums = vectors.select("vector").mapInArrow(_sums(books, parts), "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total"))
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for r in sums.collect():
            total.flat[r.slot] = r.total
        count = total[:, :, -1:]
        books = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books)
    return books


def codebook_text(books: np.ndarray, length: int) -> str:
    """All components by part, entry and position, comma-joined, without padding."""
    width = books.shape[2]
    inside = [max(0, min(width, length - width * place)) for place in range(len(books))]
    return ",".join(str(v) for book, n in zip(books, inside) for entry in book for v in entry[:n])


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> DataFrame:
    """Codes for the rows of ``vectors`` (vec_id, embedding, label).

    Components become the integers ``floor(scale * x)``. Returns vec_id, label,
    code (two hex digits for each part's entry), error (squared distance to the
    coded vector) and codebooks_sha256.

    Rows whose vector is null, empty, or holds a null or non-finite component
    are left out, as are vectors of another length than that of the smallest
    vec_id. Repeated rows each count and return. With fewer rows than
    ``entries``, codebooks are shorter. An empty table gives an empty result.
    Other columns are ignored.
    """
    whole = vectors.where(usable()).select("vec_id", "label", scaled(scale).alias("vector"))
    whole = saved(whole, "integer-vectors")
    first = whole.select(F.min_by(F.size("vector"), F.struct("vec_id", "vector"))).first()[0]
    coded = "vec_id long, label long, code string, error long"
    if first is None:
        return whole.sparkSession.createDataFrame([], coded + ", codebooks_sha256 string")
    whole = whole.where(F.size("vector") == first)
    books = fit_codebooks(whole.select("vec_id", "vector"), parts, entries, rounds)
    digest = hashlib.sha256(codebook_text(books, first).encode()).hexdigest()
    typed = whole.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector")
    return typed.mapInArrow(_encode(books, parts), coded).withColumn("codebooks_sha256", F.lit(digest))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code and error, with the error summed over its label."""
    codes = saved(compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")), "vector-codes")
    sums = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("same"))).select("vec_id", "code", "error", "label_error", "codebooks_sha256")
