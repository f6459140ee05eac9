"""Groups of near-duplicate texts: an exact join on word-shingle similarity.

Two texts link when the Jaccard similarity of their sets of five-word shingles
is at least 3/4. Comparing all pairs is out of the question, so candidates meet
through partition-and-enumerate signatures:

* Sets of a similar size share a band, and each band divides the shingle domain
  into partitions. Two similar sets of sizes a and b differ in at most
  ``(a + b) / 7`` shingles, hence in at most that many partitions, so among any
  one more than that at least one holds exactly the same shingles in both.
* With two partitions to a group and one of them free to differ, the subsets to
  enumerate are single partitions; a signature is the content of one. A set
  sends its first ``(a + b) / 7 + 1`` signatures in an order all sets agree on,
  fullest partitions first, which are the least likely to match by accident.
* A set near the top of its band also sends signatures for the next band.

Equal sets are one class and are compared once. Of the classes that share a
signature with it, each class is first checked against the closest that leads
one, judged by bit sketches that also rule out most pairs for certain, then against the
closest one outside its component. Where sketches left a class more than one to check,
those that still lie in different components are all compared. Every link is checked
on the whole sets, and no group is cut short.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restledger.llm.tables import components, saved
from restledger.llm.words import Words, mix, slices

SHINGLE = 5
# Sizes from which a new band begins: below the first, each shingle is a partition.
BANDS = np.array([0, *(32 * 3**i for i in range(20))], np.int64)
# Smallest sketch; larger sets have two to four bits per shingle.
SKETCH_BITS = 256
# Signatures that a class carries along to tell where a pair was found before.
EARLY, NEVER = 8, 2**63 - 1
# A bitmap of document ids, of fixed size, that spares most texts a second shuffle.
BITMAP = 1 << 24


class Shingles:
    """Distinct shingles of a slice of texts, ascending within each text."""

    def __init__(self, texts: pa.Array):
        words = Words(texts, lower=True)
        hashes = words.hashes()
        grams, at = words.windows(hashes, SHINGLE)
        counts = words.counts
        parts, owners = [grams], [np.searchsorted(words.first, at, "right") - 1]
        for size in range(1, SHINGLE):  # a shorter text is one shingle
            short = np.flatnonzero(counts == size)
            if len(short):
                whole, at = words.windows(hashes, size)
                parts.append(whole[np.searchsorted(at, words.first[short])])
                owners.append(short)
        grams, owner = np.concatenate(parts), np.concatenate(owners)
        if len(parts) > 1:
            order = np.argsort(owner, kind="stable")
            grams, owner = grams[order], owner[order]
        edges = np.searchsorted(owner, np.arange(len(texts) + 1))
        for a, b in zip(edges[:-1], edges[1:]):
            grams[a:b].sort()
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
        self.hashes, self.owner = grams[new], owner[new]
        self.edges = np.searchsorted(self.owner, np.arange(len(texts) + 1))
        self.sizes = np.diff(self.edges)

    def sums(self, values: np.ndarray) -> np.ndarray:
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        return total[self.edges[1:]] - total[self.edges[:-1]]

    def classes(self) -> np.ndarray:
        """One number per text that depends only on its set."""
        return mix(self.sums(mix(self.hashes)) + mix(self.sizes.astype(np.uint64)))

    def sketches(self) -> list[bytes]:
        """Bit i tells whether an odd number of shingles fall in slot i: two sets
        differ in at least as many shingles as their sketches differ in bits."""
        bits = np.maximum(SKETCH_BITS, 1 << np.ceil(np.log2(np.maximum(2 * self.sizes, 1))).astype(np.int64))
        begin = np.concatenate([[0], np.cumsum(bits)])
        slot = begin[self.owner] + (self.hashes & (bits[self.owner] - 1).astype(np.uint64)).astype(np.int64)
        odd = np.packbits((np.bincount(slot, minlength=begin[-1]) & 1).astype(np.uint8))
        return [odd[a:b].tobytes() for a, b in zip(begin[:-1] // 8, begin[1:] // 8)]

    def signatures(self) -> tuple[np.ndarray, np.ndarray]:
        """Signatures to send, and the text each belongs to."""
        band = np.searchsorted(BANDS, self.sizes, "right") - 1
        largest = self.sizes * 4 // 3  # of a similar set
        top = BANDS[band + 1] - 1
        own = self._signatures(band, (self.sizes + np.minimum(largest, top)) // 7 + 1, self.sizes > 0)
        above = self._signatures(band + 1, (self.sizes + largest) // 7 + 1, (self.sizes > 0) & (largest > top))
        return np.concatenate([own[0], above[0]]), np.concatenate([own[1], above[1]])

    def _signatures(self, band: np.ndarray, need: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        take = wanted[self.owner]
        hashes, owner = self.hashes[take], self.owner[take]
        if not len(hashes):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        parts = np.where(band == 0, 1 << 24, BANDS[band + 1] * 6 // 10).astype(np.uint64)[owner]
        part = ((hashes >> np.uint64(32)) * parts) >> np.uint64(32)
        new = np.ones(len(part), bool)
        new[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
        begin = np.flatnonzero(new)
        count = np.diff(np.append(begin, len(part)))
        signature = mix(np.add.reduceat(mix(hashes), begin) + mix(part[begin] * np.uint64(64) + band[owner[begin]].astype(np.uint64)))
        owner = owner[begin]
        rank = ((255 - np.minimum(count, 255)).astype(np.uint64) << np.uint64(36)) | (signature >> np.uint64(28))
        first = np.searchsorted(owner, np.arange(len(self.sizes) + 1))
        dense = np.cumsum(wanted) - 1
        order = np.argsort((dense[owner].astype(np.uint64) << np.uint64(44)) | rank, kind="stable")
        place = np.arange(len(order)) - first[owner[order]]
        kept = order[place < need[owner[order]]]
        # Sets with too few filled partitions also meet each other directly.
        sparse = np.flatnonzero(wanted & (np.diff(first) < need))
        meeting = mix(np.uint64(1 << 40) + band[sparse].astype(np.uint64))
        return np.concatenate([signature[kept], meeting]), np.concatenate([owner[kept], sparse])


def _map(docs: DataFrame, rows, schema: str) -> DataFrame:
    """Apply ``rows(part, shingles)`` to every slice of ``docs``."""

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                yield rows(part, Shingles(part.column("text")))

    return docs.mapInArrow(run, schema)


def _signed(h: np.ndarray) -> pa.Array:
    return pa.array(h.view(np.int64))


def _members(part, s):
    return pa.RecordBatch.from_arrays(
        [part.column("doc_id"), pa.array(s.sizes.astype(np.int64)), _signed(s.classes()), pa.array(s.sketches(), pa.binary())],
        ["doc_id", "n_shingles", "class", "sketch"],
    )


def _sent(part, s):
    signature, owner = s.signatures()
    return pa.RecordBatch.from_arrays([_signed(signature), _signed(s.classes()[owner])], ["signature", "class"])


def _checked(batches):
    """Keep the pairs whose whole sets are similar enough."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("x"), batch.column("y")):
            x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
            both = np.sort(np.concatenate([x, y]))
            common = int((both[1:] == both[:-1]).sum())
            keep.append(100 * common >= 75 * (len(both) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def check_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b; document ids) that link, by their whole shingle sets."""
    pairs = saved(pairs.distinct(), "pairs")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(F.pmod("id", F.lit(BITMAP)).alias("bit")).distinct()
    bits = needed.groupBy(F.floor(F.col("bit") / 32).alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(bit % 32)))").alias("bits")).toPandas()
    bitmap = np.zeros(BITMAP // 32, np.uint32)
    bitmap[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def sets(batches):
        for batch in batches:
            slot = batch.column("doc_id").to_numpy(zero_copy_only=False) % BITMAP
            batch = batch.filter(pa.array((shared.value[slot // 32] >> (slot % 32).astype(np.uint32) & 1).astype(bool)))
            for part in slices(batch):
                s = Shingles(part.column("text"))
                each = [s.hashes[a:b].tobytes() for a, b in zip(s.edges[:-1], s.edges[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(each, pa.binary())], ["id", "set"])

    whole = docs.mapInArrow(sets, "id long, set binary")
    joined = pairs.join(whole.select(F.col("id").alias("a"), F.col("set").alias("x")), "a").join(whole.select(F.col("id").alias("b"), F.col("set").alias("y")), "b")
    return joined.select("a", "b", "x", "y").mapInArrow(_checked, "a long, b long")


def _by_width(sketches: list[bytes]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each width, the sketches of that width and, folded in half, of the next
    one as rows of a table, and each sketch's row. Similar sets are no further apart."""
    width = np.array([len(s) for s in sketches])
    tables = {}
    for w in np.unique(width).tolist():
        row, same, double = np.zeros(len(width), np.int64), np.flatnonzero(width == w), np.flatnonzero(width == 2 * w)
        table = np.frombuffer(b"".join(sketches[i] for i in same), np.uint64).reshape(-1, w // 8)
        halves = np.frombuffer(b"".join(sketches[i] for i in double), np.uint64).reshape(-1, 2, w // 8)
        row[same], row[double] = np.arange(len(same)), len(same) + np.arange(len(double))
        tables[w] = np.concatenate([table, halves[:, 0] ^ halves[:, 1]]), row
    return tables


def _across(batches, closest: bool):
    """Pairs of one signature's classes in different components that their sketches
    do not rule out; with ``closest``, only the closest of each class, and the signature
    (held) where that leaves pairs out. Rows come sorted
    by lowest component, signature and size, so a task passes each pair of one family
    on once. Near copies share many signatures, spread over tasks: where the first few
    of both classes show a smaller one in common, the pair is left to that one. The
    smallest common signature always passes it on, so none is lost."""
    seen: set[tuple[int, int]] = set()
    family = None

    def found(pairs: list[tuple], held: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (*zip(*pairs), held)], ["a", "b", "held"])

    def pairs(rows: pa.Table):
        nonlocal family
        held: set[int] = set()
        names = ("doc_id", "n_shingles", "component", "signature", "low")
        doc, size, group, sig, low = (rows.column(c).to_numpy() for c in names)
        last = np.append(np.flatnonzero((sig[1:] != sig[:-1]) | (low[1:] != low[:-1])) + 1, len(sig))
        sketches = rows.column("sketch").to_pylist()
        early = None if closest else rows.column("early").combine_chunks().flatten().to_numpy().reshape(-1, EARLY)
        bits = _by_width(sketches)
        stop = last[np.searchsorted(last, np.arange(len(sig)), "right")]
        for i in range(len(doc)):
            if low[i] != family:
                family = low[i]
                seen.clear()
            end = i + 1 + int(np.searchsorted(size[i + 1 : stop[i]], size[i] * 4 // 3, "right"))
            near = i + 1 + np.flatnonzero(group[i + 1 : end] != group[i])
            if len(near):
                table, place = bits[len(sketches[i])]
                apart = np.bitwise_count(table[place[near]] ^ table[place[i]]).sum(1, dtype=np.int64)
                similar = 7 * apart <= size[near] + size[i]
                near, apart = near[similar], apart[similar]
                if closest and len(near):
                    if len(near) > 1:
                        held.add(int(sig[i]))
                    near = near[[apart.argmin()]]
                elif len(near):
                    before = early[i][early[i] < sig[i]]
                    near = near[~(early[near][:, :, None] == before).any((1, 2))]
                new = {(min(d, doc[i]), max(d, doc[i])) for d in doc[near]} - seen
                if new:
                    seen.update(new)
                    yield found([*new], [None] * len(new))
        if held:
            yield found([(None, None)] * len(held), [*held])

    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch]).combine_chunks()
        if not rows.num_rows:
            continue
        sig = rows.column("signature").to_numpy()
        others = np.flatnonzero(sig != sig[-1])
        begin = int(others[-1]) + 1 if len(others) else 0  # the last signature may go on
        rest = rows.slice(begin)
        if begin:
            yield from pairs(rows.slice(0, begin))
    if rest is not None:
        yield from pairs(rest)


def _apart(batches):
    """Pairs (a, b; document ids) that their sketches do not rule out, and how far
    apart the sketches are. The wider sketch is folded to the width of the other."""
    for batch in batches:
        x, y = (batch.column(c) for c in "xy")
        left, right = (side.field("sketch").to_pylist() for side in (x, y))
        widths = np.array([(len(p), len(q)) for p, q in zip(left, right)]).reshape(-1, 2)
        apart = np.zeros(len(left), np.int64)
        for pair in np.unique(widths, axis=0):
            at, words = np.flatnonzero((widths == pair).all(1)), pair.min() // 8
            folded = (
                np.bitwise_xor.reduce(np.frombuffer(b"".join(side[i] for i in at), np.uint64).reshape(len(at), -1, words), 1)
                for side in (left, right)
            )
            apart[at] = np.bitwise_count(np.bitwise_xor(*folded)).sum(1, dtype=np.int64)
        sizes = [side.field("n_shingles").to_numpy() for side in (x, y)]
        near = (7 * apart <= sizes[0] + sizes[1]) & (3 * np.maximum(*sizes) <= 4 * np.minimum(*sizes))
        out = [batch.column("key"), x.field("doc_id"), y.field("doc_id"), pa.array(apart)]
        yield pa.RecordBatch.from_arrays(out, ["key", "a", "b", "apart"]).filter(pa.array(near))


def _closest(pairs: DataFrame, first: DataFrame) -> DataFrame:
    """For every key in ``pairs`` (key, low, class), its pair of closest sketches,
    as document ids (a, b); none where no pair can be similar."""
    side = F.struct("doc_id", "n_shingles", "sketch")
    both = pairs.distinct().join(first.select(F.col("class").alias("low"), side.alias("x")), "low").join(first.select("class", side.alias("y")), "class")
    near = both.select("key", "x", "y").mapInArrow(_apart, "key long, a long, b long, apart long")
    return near.groupBy("key").agg(F.min_by(F.struct("a", "b"), F.struct("apart", "a", "b")).alias("p")).select("p.*")


def _open(met: DataFrame, first: DataFrame, found: DataFrame) -> DataFrame:
    """Classes of signatures that still join several components, with their own
    component and the signature's lowest (low)."""
    placed = first.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    same = Window.partitionBy("signature")
    low, high = F.min("component").over(same), F.max("component").over(same)
    rows = met.select("signature", "class").join(placed.select("class", "component", "doc_id"), "class").withColumns({"low": low, "high": high})
    return rows.where("low < high").select("signature", "class", "low").join(placed, "class")


def _with_early(rows: DataFrame) -> DataFrame:
    """Adds each class's smallest signatures in ``rows`` (early), padded to ``EARLY``."""
    mine = Window.partitionBy("class")
    rows = rows.withColumn("place", F.row_number().over(mine.orderBy("signature")))
    early = F.collect_list(F.when(F.col("place") <= EARLY, F.col("signature"))).over(mine)
    return rows.withColumn("early", F.slice(F.concat(early, F.array_repeat(F.lit(NEVER), EARLY)), 1, EARLY)).drop("place", "class")


def similar_groups(docs: DataFrame) -> DataFrame:
    """Near-duplicate groups of ``docs`` (doc_id, text).

    Words are split at ASCII white space, A to Z lower-cased. A set holds a text's
    distinct five-word shingles, or all its words as one when there are fewer.
    Returns per row doc_id, n_shingles and component_id, the smallest doc_id
    reachable over links, itself included. Null and empty texts have no shingles
    and link with nothing; a null doc_id keeps a null component and links nothing;
    rows that share a doc_id share its component. Other columns are ignored.
    """
    every = docs.select(F.col("doc_id").cast("long"), "text")
    docs = every.where("doc_id IS NOT NULL")
    members = saved(_map(every, _members, "doc_id long, n_shingles long, class long, sketch binary"), "sets")
    real = members.where("n_shingles > 0 AND doc_id IS NOT NULL")
    first = real.groupBy("class").agg(F.min_by(F.struct("doc_id", "n_shingles", "sketch"), "doc_id").alias("r")).select("class", "r.*")
    first = saved(first, "classes")

    same = Window.partitionBy("signature")
    sent = _map(docs, _sent, "signature long, class long")
    met = sent.withColumns({"low": F.min("class").over(same), "high": F.max("class").over(same)}).where("low < high").select("signature", "class", "low")
    met = saved(met.distinct(), "signatures")

    stars = met.where("class <> low").select(F.col("class").alias("key"), "low", "class")
    found = components(check_pairs(_closest(stars, first), docs))
    for closest in (True, False):
        rows = _open(met, first, found).select("low", "signature", "class", "doc_id", "n_shingles", "component", "sketch")
        rows = rows.drop("class") if closest else _with_early(rows)
        rows = rows.repartition("low", "signature").sortWithinPartitions("low", "signature", "n_shingles", "doc_id")
        across = rows.mapInArrow(partial(_across, closest=closest), "a long, b long, held long")
        if closest:  # all other signatures have passed on every pair already
            across = saved(across, "across")
            met = met.join(across.select(F.col("held").alias("signature")).distinct(), "signature", "left_semi")
        found = components(found.toDF("a", "b").union(check_pairs(across.where("a IS NOT NULL").select("a", "b"), docs)))

    heads = first.select("class", F.col("doc_id").alias("head")).join(found.withColumnRenamed("id", "head"), "head", "left").select("class", F.coalesce("component", "head").alias("component_id"))
    out = members.drop("sketch").withColumn("class", F.when(F.col("n_shingles") > 0, F.col("class"))).join(heads, "class", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
