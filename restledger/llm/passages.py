"""Remove passages that an earlier document already has.

The texts of earlier documents are the reference, as in relative Lempel-Ziv
parsing: a document is cut greedily into factors found in the reference, and
factors of at least ``size`` words are removed. The reference is too large for
one machine, so it is indexed in blocks spread over the cluster:

1. Of every ``size`` words the smallest hash of five consecutive words is the
   anchor. Equal runs have equal anchors, and a long text has one anchor per
   four to five words. Anchors seen in one document only are dropped.
2. Around the others every run of ``size`` words is indexed with the earliest
   document that has it. Runs a document shares with an earlier one go back to it.
   Most copies of a very common passage are settled inside the task that reads them.
3. There, runs that follow each other join into factors. A factor ends where the
   next run is not in the reference, and a run that straddles two factors was
   looked up like any other, so no word at a boundary is missed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restledger.llm.words import Words, slices

ANCHOR_WORDS = 5


def run_anchors(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and anchor of every run of ``size`` words in one text."""
    runs, first = words.windows(hashes, size)
    grams = np.full(len(hashes), np.iinfo(np.uint64).max, np.uint64)
    width = min(ANCHOR_WORDS, size)
    gram, at = words.windows(hashes, width)
    grams[at] = gram
    anchors, reach, need = grams, 1, size - width + 1
    while reach < need:
        step = min(reach, need - reach)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        reach += step
    return runs, first, anchors[first]


def _signed(h: np.ndarray) -> pa.Array:
    return pa.array(h.view(np.int64))


def settled(keys: np.ndarray, docs: pa.Array, ends: bool = False) -> np.ndarray:
    """Which rows need not be compared with other tasks: a smaller document among
    these rows has the same key. With ``ends`` a larger one must have it as well.
    The smallest document of each key stays open (with ``ends`` the largest, too),
    so a passage that very many documents share leaves a task only once or twice."""
    rows = np.flatnonzero(docs.is_valid().to_numpy(zero_copy_only=False))
    doc = docs.fill_null(0).to_numpy()
    rows = rows[np.lexsort((doc[rows], keys[rows]))]
    key, doc = keys[rows], doc[rows]
    edges = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]])) if len(rows) else np.zeros(1, np.int64)
    size = np.diff(edges)
    inner = doc > np.repeat(doc[edges[:-1]], size)
    if ends:
        inner &= doc < np.repeat(doc[edges[1:] - 1], size)
    out = np.zeros(len(keys), bool)
    out[rows] = inner
    return out


def _compared(name: str, keys: np.ndarray, docs: pa.Array, ends: bool) -> pa.RecordBatch:
    """Rows (key, doc_id, alone); ``alone`` is the doc_id of settled rows."""
    alone = pc.if_else(pa.array(settled(keys, docs, ends)), docs, pa.scalar(None, docs.type))
    return pa.RecordBatch.from_arrays([_signed(keys), docs, alone], [name, "doc_id", "alone"])


def _anchors(size: int):
    def anchors(batches):
        for batch in batches:
            for part in slices(batch):
                words = Words(part.column("text"))
                _, first, anchor = run_anchors(words, words.hashes(), size)
                doc = np.searchsorted(words.first, first, "right") - 1
                new = np.ones(len(first), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
                yield _compared("anchor", anchor[new], part.column("doc_id").take(pa.array(doc[new])), ends=True)

    return anchors


def _found(part: pa.RecordBatch, row: int, column: str) -> np.ndarray | None:
    value = part.column(column)[row]
    return value.values.to_numpy().view(np.uint64) if value.is_valid else None


def _runs(size: int):
    def runs(batches):
        for batch in batches:
            for part in slices(batch):
                words = Words(part.column("text"))
                run, first, anchor = run_anchors(words, words.hashes(), size)
                edges = np.searchsorted(first, words.first)
                keep = [np.zeros(0, np.int64)]
                for row in np.flatnonzero(part.column("anchors").is_valid().to_numpy(zero_copy_only=False)):
                    a, b = edges[row], edges[row + 1]
                    keep.append(a + np.flatnonzero(np.isin(anchor[a:b], _found(part, row, "anchors"))))
                keep = np.concatenate(keep)
                doc = np.searchsorted(words.first, first[keep], "right") - 1
                yield _compared("run", run[keep], part.column("doc_id").take(pa.array(doc)), ends=False)

    return runs


def factors(first: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Greedy factors, as word ranges, from the ascending first words of runs found."""
    out: list[tuple[int, int]] = []
    for a in first.tolist():
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], a + size)
        else:
            out.append((a, a + size))
    return out


def _remove(size: int, keep_text: bool):
    def remove(batches):
        for batch in batches:
            for part in slices(batch):
                shared = part.column("runs").is_valid().to_numpy(zero_copy_only=False)
                words = Words(part.column("text"))
                run, first, _ = run_anchors(words, words.hashes(), size) if shared.any() else (None, None, None)
                removed, kept = [], []
                for row, text in enumerate(part.column("text")):
                    tokens = (text.as_py() or "").encode().split()
                    n = len(tokens)
                    if shared[row]:
                        a, b = np.searchsorted(first, words.first[row : row + 2])
                        hit = first[a:b][np.isin(run[a:b], _found(part, row, "runs"))] - words.first[row]
                        for begin, end in reversed(factors(hit, size)):
                            del tokens[begin:end]
                    removed.append(n - len(tokens))
                    kept.append(b" ".join(tokens))
                columns = [
                    part.column("doc_id"),
                    pa.array(words.counts.astype(np.int64)),
                    pa.array(removed, pa.int64()),
                    pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
                ]
                names = ["doc_id", "n_words", "n_removed", "kept_sha256"]
                if keep_text:
                    columns.append(pa.array([k.decode() for k in kept], pa.string()))
                    names.append("kept_text")
                yield pa.RecordBatch.from_arrays(columns, names)

    return remove


def remove_repeated_passages(docs: DataFrame, size: int = 13, keep_text: bool = False) -> DataFrame:
    """Remove from each text of ``docs`` (doc_id, text) every word inside ``size``
    consecutive words that a document with a smaller doc_id also has.

    Returns doc_id, n_words, n_removed, kept_sha256 (of the kept words joined by
    spaces) and, with ``keep_text``, kept_text. Null and empty texts have no
    words. Rows that share a doc_id do not count as earlier than each other; a
    row without doc_id is kept whole and removes nothing. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    anchors = docs.mapInArrow(_anchors(size), "anchor long, doc_id long, alone long").where("doc_id IS NOT NULL")
    same = Window.partitionBy("anchor", "alone")
    shared = anchors.withColumns({"low": F.min("doc_id").over(same), "high": F.max("doc_id").over(same)}).where("alone IS NOT NULL OR low < high")
    wanted = shared.groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    runs = docs.join(wanted, "doc_id", "left").mapInArrow(_runs(size), "run long, doc_id long, alone long")
    same = Window.partitionBy("run", "alone")
    earlier = runs.withColumn("low", F.min("doc_id").over(same)).where("alone IS NOT NULL OR low < doc_id")
    found = earlier.groupBy("doc_id").agg(F.collect_list("run").alias("runs"))
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * keep_text
    return docs.join(found, "doc_id", "left").mapInArrow(_remove(size, keep_text), schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 13 words or more that earlier ones have."""
    return remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
