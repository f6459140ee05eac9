"""Pack documents into training sequences without changing their order.

Tokens of consecutive documents form one stream. Where to cut it is a dynamic
programme over the places a cut may fall: the end of a document costs
nothing, the end of a sentence a little, the middle of a sentence more, and
every padding token costs one. A sequence reaches back at most ``length``
tokens, so the best earlier cut is the minimum of a sliding window, kept in a
monotone queue: each place enters and leaves once. A sequence whose length is
a power of two needs no padding.

The stream is cut in stretches of about a million tokens, so memory does not
depend on the partition; only a stretch's last sequence may end early.
"""

from __future__ import annotations

import zlib
from collections import deque
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from restledger.llm.token_store import in_document_order
from restledger.llm.tokens import default_tokenizer, encoder

STRETCH = 1 << 20
SENTENCE_COST, WORD_COST, SEQUENCE_COST = 4, 40, 4
# Inside a longer sentence, one place in so many tokens may be cut.
WORD_STEP = 128


def best_cuts(places: np.ndarray, costs: np.ndarray, length: int) -> np.ndarray:
    """The cheapest ends of sequences over ``places`` (ascending, the last one is
    the end of the stretch; no two more than ``length`` apart)."""
    at = [0, *places.tolist()]
    cost = [0, *costs.tolist()]
    n = len(at)
    exact: dict[int, list[int]] = {}
    spots = np.array(at)
    for k in range(length.bit_length()):
        if 1 << k <= length:
            i = np.searchsorted(spots, spots - (1 << k))
            for j in np.flatnonzero(spots[i] == spots - (1 << k)).tolist():
                exact.setdefault(j, []).append(int(i[j]))
    best, came = [0] * n, [0] * n
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost so far + place, index), rising
    for j in range(1, n):
        here = at[j]
        while at[queue[0][1]] < here - length:
            queue.popleft()
        value, i = queue[0]
        value += length - here
        for e in exact.get(j, ()):
            if best[e] < value:
                value, i = best[e], e
        best[j], came[j] = value + cost[j] + SEQUENCE_COST, i
        entry = (best[j] + here, j)
        while queue and queue[-1][0] >= entry[0]:
            queue.pop()
        queue.append(entry)
    cuts, j = [], n - 1
    while j:
        cuts.append(at[j])
        j = came[j]
    return np.array(cuts[::-1])


@lru_cache(maxsize=2)
def sentence_ends(path: str) -> np.ndarray:
    """For each id, whether its token ends a sentence or a line."""
    library = encoder(path).library
    return np.array([(library.id_to_token(i) or " ")[-1] in ".!?Ċ" for i in range(encoder(path).size)])


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a cut may fall, and what a cut there costs."""
    cost = np.full(len(ids) + 1, -1, np.int64)
    step = min(WORD_STEP, length)
    cost[np.flatnonzero(ends_sentence[np.minimum(ids, len(ends_sentence) - 1)]) + 1] = SENTENCE_COST
    cost[doc_ends] = 0
    cost[-1] = 0
    known = np.concatenate([[0], np.flatnonzero(cost >= 0)])
    gaps = np.flatnonzero(np.diff(known) > step)
    for a, b in zip(known[gaps], known[gaps + 1]):
        cost[a + step : b : step] = WORD_COST
    places = np.flatnonzero(cost >= 0)
    places = places[places > 0]
    return places, cost[places]


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = 2048, end_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """Sequences of at most ``length`` tokens over ``docs`` (doc_id, text), in
    ascending doc_id, each document followed by ``end_id``.

    Returns one row per piece of a document: doc_id, start (the document's
    tokens before it), length, ids_crc32 (of its ids as little-endian unsigned
    32-bit integers), doc_tokens, sequence_id, offset in the sequence and, with
    ``keep_ids``, the ids. A null or empty text has its end id alone; rows that
    share a doc_id are packed one after the other; other columns are ignored.
    """
    path = tokenizer or default_tokenizer()

    def pack(batches):
        enc, ends_sentence = encoder(path), sentence_ends(path)
        sequence = TaskContext.get().partitionId() << 33
        held, size = [], 0  # (doc_id, start, ids, tokens of the whole document)

        def flush():
            nonlocal sequence, held, size
            ids = np.concatenate([h[2] for h in held]).astype("<u4")
            doc_ends = np.cumsum([len(h[2]) for h in held])
            whole = np.array([h[1] + len(h[2]) == h[3] for h in held])
            cuts = best_cuts(*cut_places(ids, doc_ends[whole], ends_sentence, length), length)
            edges = np.unique(np.concatenate([cuts, doc_ends]))
            begins = np.concatenate([[0], edges[:-1]])
            doc = np.searchsorted(doc_ends, begins, "right")
            inside = np.searchsorted(cuts, begins, "right")
            doc_begin = np.concatenate([[0], doc_ends[:-1]])[doc]
            columns = [
                pa.array([held[d][0] for d in doc], pa.int64()),
                pa.array(np.array([h[1] for h in held])[doc] + begins - doc_begin, pa.int64()),
                pa.array(edges - begins, pa.int64()),
                pa.array([zlib.crc32(ids[a:b]) for a, b in zip(begins, edges)], pa.int64()),
                pa.array(np.array([h[3] for h in held])[doc], pa.int64()),
                pa.array(sequence + inside, pa.int64()),
                pa.array(begins - np.concatenate([[0], cuts])[inside], pa.int64()),
            ]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            if keep_ids:
                columns.append(pa.array([ids[a:b].view(np.int32) for a, b in zip(begins, edges)], pa.list_(pa.int32())))
                names.append("ids")
            sequence, held, size = sequence + len(cuts), [], 0
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(enc.ids(text.as_py()), np.uint32(end_id))
                for a in range(0, len(ids), STRETCH):
                    held.append((doc, a, ids[a : a + STRETCH], len(ids)))
                    size += len(held[-1][2])
                    if size >= STRETCH:
                        yield flush()
        if held:
            yield flush()

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return in_document_order(docs).mapInArrow(pack, schema + ", ids array<int>" * keep_ids)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, packed into sequences of 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
