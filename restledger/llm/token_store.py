"""Token-id files with Elias-Fano document boundaries.

A store is a Parquet folder. Each row is a shard: the ids of consecutive
documents end to end in one binary value, and where each document ends, as an
Elias-Fano sequence: the low bits of every end packed side by side, the high
bits as a bit array with one set bit per document. That takes about
``2 + log2(mean length)`` bits a document instead of 64, and any end is read
without unpacking the others, from marks kept at every 64th document.

Shards follow ascending doc_id. Spark's own commit protocol writes them, so a
lost executor costs a retried task and any file system Spark knows will do.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restledger.llm.tokens import default_tokenizer, encoder
from restledger.runtime import new_run_folder

SHARD_IDS = 1 << 20
MARK_EVERY = 64

SHARD = (
    "part int, shard int, start_in_part long, n_ids long, id_bytes int, doc_ids array<long>, "
    "low_bits int, low binary, high binary, marks binary, ids binary"
)


class EliasFano:
    """A non-decreasing sequence of integers in near-minimal space."""

    def __init__(self, low_bits: int, low: bytes, high: bytes, marks: bytes):
        self.low_bits, self.low, self.high, self.marks = low_bits, low, high, marks

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.int64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        bits = max(0, (top // n).bit_length() - 1) if n else 0
        low = np.packbits(((values[:, None] >> np.arange(bits)) & 1).astype(np.uint8).ravel(), bitorder="little")
        ones = (values >> bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(bits, low.tobytes(), np.packbits(high, bitorder="little").tobytes(), ones[::MARK_EVERY].astype(np.uint64).tobytes())

    def all(self, n: int) -> np.ndarray:
        """The first ``n`` values."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[:n]
        packed = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[: n * self.low_bits]
        low = packed.reshape(n, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return ((ones - np.arange(n)) << self.low_bits) | low

    def select(self, i: int) -> int:
        """Value ``i`` alone: from the nearest mark, count set bits up to the i-th."""
        at = int(np.frombuffer(self.marks, np.uint64)[i // MARK_EVERY])
        left = i % MARK_EVERY
        while left:
            at += 1
            left -= self.high[at >> 3] >> (at & 7) & 1
        low = 0
        for b in range(self.low_bits):
            bit = i * self.low_bits + b
            low |= (self.low[bit >> 3] >> (bit & 7) & 1) << b
        return (at - i) << self.low_bits | low


def in_document_order(docs: DataFrame) -> DataFrame:
    """doc_id and text, ranged over partitions and sorted by doc_id; rows that
    share a doc_id follow their text, a null doc_id comes first."""
    return docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")


def write_token_store(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2) -> None:
    """Encode every text of ``docs`` (doc_id, text), append ``end_id`` to each and
    write the store to the new folder ``path``. A null text has its end id alone."""
    file = tokenizer or default_tokenizer()

    def shards(batches):
        enc = encoder(file)
        kind = np.uint16 if enc.size <= 1 << 16 and end_id < 1 << 16 else np.uint32
        part, number, start = TaskContext.get().partitionId(), 0, 0
        docs_in, ids, held = [], [], 0

        def flush():
            nonlocal number, start, docs_in, ids, held
            ends = EliasFano.encode(np.cumsum([len(i) for i in ids]))
            row = {
                "part": part, "shard": number, "start_in_part": start, "n_ids": held, "id_bytes": kind().itemsize, "doc_ids": docs_in,
                "low_bits": ends.low_bits, "low": ends.low, "high": ends.high, "marks": ends.marks, "ids": np.concatenate(ids).tobytes(),
            }
            types = {"part": pa.int32(), "shard": pa.int32(), "id_bytes": pa.int32(), "low_bits": pa.int32(), "doc_ids": pa.list_(pa.int64())}
            out = pa.RecordBatch.from_arrays([pa.array([v], types.get(k)) for k, v in row.items()], list(row))
            number, start, docs_in, ids, held = number + 1, start + held, [], [], 0
            return out

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids.append(np.append(enc.ids(text.as_py()), end_id).astype(kind))
                docs_in.append(doc)
                held += len(ids[-1])
                if held >= SHARD_IDS:
                    yield flush()
        if ids:
            yield flush()

    in_document_order(docs).mapInArrow(shards, SHARD).write.parquet(path)


def read_token_store(spark: SparkSession, path: str, keep_ids: bool = False) -> DataFrame:
    """Documents of a store: doc_id, start (ids of all documents before it),
    n_tokens (with the end id), ids_crc32 (of its ids as little-endian unsigned
    32-bit integers) and, with ``keep_ids``, the ids."""
    shards = spark.read.schema(SHARD).parquet(path)
    # One row per written partition, whatever the number of documents.
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before")
    )

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                n = len(row["doc_ids"])
                ends = EliasFano(row["low_bits"], row["low"], row["high"], row["marks"]).all(n)
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                each = [ids[a:b] for a, b in zip(starts, ends)]
                columns = [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["before"] + row["start_in_part"], pa.int64()),
                    pa.array(ends - starts, pa.int64()),
                    pa.array([zlib.crc32(x) for x in each], pa.int64()),
                ]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if keep_ids:
                    columns.append(pa.array(each, pa.list_(pa.int64())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * keep_ids
    return shards.join(F.broadcast(parts), "part").mapInArrow(documents, schema)


def document_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to a new store in the shared folder and list
    the documents as the files hold them."""
    path = new_run_folder(spark, "token-store")
    write_token_store(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return read_token_store(spark, path)
