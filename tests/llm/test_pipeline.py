"""Each stage of the corpus pipeline on its own, on small invented documents with
nulls, repeated rows and clashing column names."""

import random

import pytest

import corpus_pipeline
from restledger.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, words string, trusted long"


def _prose(seed, n=120):
    rng = random.Random(seed)
    words = ["river", "stone", "morning", "quiet", "letter", "window", "garden", "follow", "carry", "under", "often", "seven"]
    return " ".join(rng.choice(words) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = {i: _prose(i) for i in range(8)}
    texts |= {8: texts[1] + " again", 9: None, 10: "", 11: "too short", 12: _prose(12) + " write to ann@example.com"}
    rows = [(i, t, "en", "web", len(t or ""), "k", "w", i) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[2], (None, _prose(20), None, None, 1, "k", "w", 0)], SCHEMA)


@pytest.fixture
def folder(spark, scratch):
    spark.createDataFrame([(i, 1, 0) for i in range(6)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_quality_keeps_whole_rows(spark, docs, folder):
    out = corpus_pipeline.quality_rules(spark, docs, folder)
    assert out.columns == docs.columns
    rows = out.collect()
    assert {r.kept for r in rows} == {"k"} and {r.words for r in rows} == {"w"}
    ids = [r.doc_id for r in rows]
    assert ids.count(2) == 2 and not {9, 10, 11} & set(ids) and {0, 1, 2, 3, 4, 5} <= set(ids)


def test_one_near_duplicate_stays(spark, docs, folder):
    out = corpus_pipeline.near_duplicates(spark, docs, folder)
    ids = sorted((r.doc_id for r in out.collect()), key=str)
    assert out.columns == docs.columns and ids == sorted([*range(8), 2, 9, 10, 11, 12, None], key=str)


def test_personal_data_is_hidden(spark, docs, folder):
    rows = {r.doc_id: r for r in corpus_pipeline.personal_data(spark, docs, folder).collect()}
    assert rows[12].text == _prose(12) + " write to [email]" and rows[12].n_chars == len(rows[12].text)
    assert rows[3].text == _prose(3) and rows[9].text is None


def test_weights_are_met_within_half_a_document(spark, docs):
    sized = spark.createDataFrame([(i, "d", "en", s, 10 + i % 7) for i in range(300) for s in ("a", "b")], "doc_id long, domain string, lang string, source string, n_tokens long")
    weights = spark.createDataFrame([("d", "en", "a", 3.0), ("d", "en", "b", 1.0)], "domain string, lang string, source string, weight double")
    for seed in range(3):
        shares = mixing.shares(sized, budget=5000.0, weights=weights, seed=seed)
        used = mixing.with_copies(sized, shares, seed).selectExpr("source", "copies * n_tokens AS n").groupBy("source").sum("n").collect()
        got = dict(tuple(r) for r in used)
        assert abs(got["a"] - 3750) <= 8 and abs(got["b"] - 1250) <= 8


def test_source_weights_keep_columns(spark, docs, folder):
    out = corpus_pipeline.source_weights(spark, docs, folder)
    assert out.columns == docs.columns and out.count() > 0


def test_packing_covers_every_document_once(spark, docs, folder):
    unique = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    pieces = corpus_pipeline.packing(spark, unique, folder).collect()
    assert {p.doc_id for p in pieces} == set(range(13))
    assert all(sum(p.length for p in pieces if p.doc_id == i) == next(p.doc_tokens for p in pieces if p.doc_id == i) for i in range(13))
