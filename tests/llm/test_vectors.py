"""Vector codes and hard negatives against brute force, on small rows with
nulls, odd numbers, ties, repeated rows and an extra column."""

import hashlib
import math
import random

import numpy as np
import pytest

from restledger.llm import hard_negatives, vector_codes, vector_search
from restledger.llm.vectors import LARGEST, PACKS, met

SCHEMA = "vec_id long, embedding array<float>, label int, code string, rank string"


def _rows(n, dims, seed=3):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.5) for _ in range(dims)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in centres[i % 4]], rng.choice([i % 4, 0, None]), "x", "y") for i in range(n)]
    rows += [(n + i, list(rows[i][1]), rows[i][2], "x", "y") for i in range(min(8, n))]  # ties
    odd = [None, [], [None] * dims, [math.nan] * dims, [math.inf] + [0.0] * (dims - 1)]
    return rows + [(n + 20 + i, v, 1, "x", "y") for i, v in enumerate(odd)]


def _integers(rows, scale):
    """Integer vectors of the usable rows, by id."""
    fine = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    return [(r[0], [math.floor(float(np.float32(x)) * scale) for x in r[1]], r[2]) for r in fine]


def _codes(rows, parts, entries, rounds):
    """The codes by plain loops over all entries."""
    width = -(-len(rows[0][1]) // parts)
    cut = lambda v, p: v[p * width : (p + 1) * width]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[cut(v, p) for _, v, _ in sorted(rows)[:entries]] for p in range(parts)]
    pick = lambda v, p: min(range(len(books[p])), key=lambda e: (distance(cut(v, p), books[p][e]), e))
    for _ in range(rounds):
        chosen = [[pick(v, p) for _, v, _ in rows] for p in range(parts)]
        for p in range(parts):
            for e in range(len(books[p])):
                mine = [cut(v, p) for (_, v, _), c in zip(rows, chosen[p]) if c == e]
                if mine:
                    books[p][e] = [sum(c) // len(mine) for c in zip(*mine)]
    text = ",".join(str(x) for b in books for e in b for x in e)
    codes = {}
    for i, v, _ in rows:
        entry = [pick(v, p) for p in range(parts)]
        codes[i] = ("".join(f"{e:02x}" for e in entry), sum(distance(cut(v, p), books[p][e]) for p, e in enumerate(entry)))
    return codes, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(("n", "dims", "parts"), [(90, 24, 8), (70, 10, 4), (5, 8, 8)])
def test_codes_equal_plain_search_over_all_entries(spark, n, dims, parts):
    rows = _rows(n, dims)
    out = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=parts, rounds=3).collect()
    want, digest = _codes(_integers(rows, 4096), parts, 16, 3)
    assert {r.vec_id: (r.code, r.error) for r in out} == want
    assert len(out) == len(want) and {r.codebooks_sha256 for r in out} == {digest}


def test_nearest_entry_of_random_parts():
    rng = np.random.default_rng(1)
    for width in (1, 3, 8, 13):
        parts, entries = rng.integers(-4, 4, (300, width)), rng.integers(-4, 4, (16, width))
        full = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        entry, distance = vector_codes.nearest(parts, entries)
        assert (entry == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()


def test_coordinates_are_ordered_by_changes_of_sign():
    order = vector_codes.transform(np.eye(8, dtype=np.int64)).T
    assert [(r[1:] != r[:-1]).sum() for r in order] == list(range(8))


def test_vectors_beyond_the_exact_range_stop_the_job(spark):
    rows = spark.createDataFrame([(1, [float(LARGEST)], 0, "", "")], SCHEMA)
    with pytest.raises(Exception, match="component beyond"):
        vector_codes.compress_vectors(rows).collect()


def _mined(rows, anchors, positives, negatives, percent):
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for i, a, label in anchors:
        ranked = sorted((-dot(a, v), j, lab) for j, v, lab in rows)
        for p, j, _ in [r for r in ranked if r[2] == label and r[1] != i][:positives]:
            near = [r for r in ranked if r[2] != label and percent * -p <= 100 * -r[0] <= 100 * -p][:negatives]
            out += [(i, j, rank, other, -p, -q) for rank, (q, other, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("dims", [8, 11])
def test_hard_negatives_equal_full_ranking(spark, monkeypatch, dims):
    monkeypatch.setattr(hard_negatives, "BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 4)
    rows = _rows(80, dims)
    table = spark.createDataFrame(rows + rows[:3], SCHEMA)  # repeated rows count once
    got = hard_negatives.hard_negatives(table, table.where("vec_id % 5 = 0"), positives=3, negatives=4)
    whole = [r for r in _integers(rows, 256) if r[2] is not None]
    want = _mined(whole, [r for r in whole if r[0] % 5 == 0], 3, 4, 80)
    assert len(want) > 50 and sorted(tuple(r) for r in got.collect()) == want


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_codes.compress_vectors(empty).collect() == []
    assert hard_negatives.hard_negatives(empty, empty).collect() == []


def test_cells_bound_every_score():
    rng = np.random.default_rng(8)
    for spread in (3, 300, 2**23):
        vectors, queries = (rng.integers(-spread, spread, (n, 16)) for n in (200, 20))
        lower, upper = vector_search.score_bounds(queries, *vector_search.approximation(vectors))
        exact = queries @ vectors.T
        assert (lower <= exact).all() and (exact <= upper).all()
        assert ((upper - lower).max() < np.abs(exact).max() / 8)


def test_blocks_meet_queries_without_copies_on_every_executor(spark):
    blocks = spark.range(30).selectExpr("id AS block", "CAST(id % 2 AS int) AS dims")
    packs = spark.range(2 * PACKS).selectExpr("id AS pack", "CAST(id % 2 AS int) AS dims")
    pairs = met(blocks, packs, 2 * PACKS)
    assert sorted((r.block, r.pack) for r in pairs.collect()) == [(b, p) for b in range(30) for p in range(2 * PACKS) if b % 2 == p % 2]
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("spread", [5, 300, 2**23])
def test_looked_up_scores_are_inner_products(spread):
    rng = np.random.default_rng(4)
    vectors, anchors = (rng.integers(-spread, spread, (n, 21)) for n in (hard_negatives.STEP + 7, 9))
    assert (hard_negatives.scores(anchors, *hard_negatives.bit_planes(vectors)) == anchors @ vectors.T).all()
