"""From raw documents to training sequences, in five stages.

Each stage takes what the one before it kept, read back from Parquet, so a
failed run costs one stage. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restledger.llm.mixing import repeat_to_weights
from restledger.llm.packing import pack_documents
from restledger.llm.personal_data import hide_personal_data, labelled_lines, train
from restledger.llm.quality import judge_quality
from restledger.llm.similar import similar_groups
from restledger.runtime import new_run_folder


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules. Null and empty texts fail them;
    repeated rows are judged alike, and all columns stay as they are."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), "doc_id", "text")
    return judge_quality(rows, labels).where("kept").select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Texts without words, and rows without a doc_id, are no duplicates and stay.
    Rows that share a doc_id count as one document, and stay or go together.
    """
    copies = similar_groups(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind. Null texts stay null."""
    return hide_personal_data(docs, train(labelled_lines(docs))).withColumn("n_chars", F.length("text").cast("long"))


def source_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out, so that large sources weigh less. Rows that
    share a doc_id are repeated alike; a null language or source is one of its own."""
    return repeat_to_weights(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents, placed in sequences of 2,048 tokens, with their ids.
    A null or empty text is a document of its end mark alone."""
    return pack_documents(docs, keep_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source weights", source_weights),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs, root = spark.read.parquet(f"{folder}/documents.parquet"), new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{root}/{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
