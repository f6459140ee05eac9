"""Mix sources to target weights over a tree of domain, language and source.

A token budget flows down the tree. At each node it is shared among the
children by weight, but no child gets more than it can give: its tokens times
the epochs allowed. What one child cannot give goes to its siblings first,
and only what a whole branch cannot give goes to the branch's own siblings.

A leaf then gives whole epochs of all its documents and the first part of one
more, in an order drawn from a seed. That part is fixed by a single number per
leaf, the last hash taken, so documents are neither sorted nor moved.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restledger.llm.tables import saved
from restledger.llm.tokens import default_tokenizer, encoder

LEVELS = ["domain", "lang", "source"]
# Slices of a leaf's seeded order; only the slice in which its share ends is sorted.
SLICES_BITS = 10


def length_domain(text: str = "text") -> Column:
    """Documents name no domain, so their form stands for one: note, article or book."""
    n = F.coalesce(F.length(text), F.lit(0))
    return F.when(n < 1_000, "note").when(n < 10_000, "article").otherwise("book")


def with_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` with n_tokens, the tokens of its text, in place of text."""
    path = tokenizer or default_tokenizer()
    others = [f for f in docs.schema.fields if f.name != "text"]

    def count(batches):
        for batch in batches:
            n = pa.array([len(encoder(path).ids(t.as_py())) for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), n], [*(f.name for f in others), "n_tokens"])

    schema = docs.select(*[f"`{f.name}`" for f in others]).withColumn("n_tokens", F.lit(0).cast("long")).schema
    return docs.mapInArrow(count, schema)


def _seeded(seed: int, epoch: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch.cast("long"), "doc_id")


def budgets(leaves: DataFrame, budget: float, epochs: int, flatten: float) -> DataFrame:
    """Share ``budget`` tokens over ``leaves`` (the levels and tokens). A node weighs
    ``weight`` if its leaves carry one (summed), else its tokens to the power ``flatten``."""
    given = "weight" in leaves.columns
    shares = None
    for depth in range(1, len(LEVELS) + 1):
        up = LEVELS[: depth - 1]
        nodes = leaves.groupBy(*LEVELS[:depth]).agg(F.sum("tokens").alias("tokens"), *([F.sum("weight").alias("weight")] if given else []))
        nodes = nodes.withColumn("weight", F.col("weight").cast("double") if given else F.pow("tokens", F.lit(flatten)))
        nodes = nodes.withColumn("most", F.when(F.col("weight") > 0, F.col("tokens") * F.lit(float(epochs))).otherwise(0.0))
        nodes = nodes.join(shares, up) if up else nodes.withColumn("above", F.lit(float(budget)))
        # Children fill up in the order of what they can give per unit of weight.
        nodes = nodes.withColumn("ratio", F.when(F.col("weight") > 0, F.col("most") / F.col("weight")).otherwise(0.0))
        siblings = Window.partitionBy(*(up or [F.lit(0)]))
        order = siblings.orderBy("ratio", LEVELS[depth - 1])
        filled = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("level", F.when(rest > 0, (F.col("above") - filled) / rest).otherwise(0.0))
        open_level = F.max(F.when(F.col("ratio") > F.col("level"), F.col("level"))).over(siblings)
        nodes = nodes.withColumn("share", F.when(F.col("ratio") <= F.col("level"), F.col("most")).otherwise(F.col("weight") * open_level))
        shares = nodes.select(*LEVELS[:depth], F.greatest("share", F.lit(0.0)).alias("above"))
    return leaves.join(shares, LEVELS).withColumnRenamed("above", "budget")


def shares(sized: DataFrame, budget: float | None = None, epochs: int = 4, flatten: float = 0.7, seed: int = 7, weights: DataFrame | None = None) -> DataFrame:
    """What each leaf gives: full_epochs, and last_hash, up to which its next epoch is taken.

    ``sized`` has doc_id, the levels (not null) and n_tokens. ``budget`` defaults
    to all tokens present. ``weights`` (the levels and weight) sets target
    weights; leaves it does not name weigh nothing.
    """
    leaves = sized.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens"))
    if weights is not None:
        leaves = leaves.join(weights.groupBy(*LEVELS).agg(F.sum("weight").alias("weight")), LEVELS, "left").fillna(0.0, ["weight"])
    leaves = saved(leaves, "mixing")
    total = budget if budget is not None else float(leaves.agg(F.sum("tokens")).first()[0] or 0)
    plan = budgets(leaves, total, epochs, flatten).withColumn(
        "full_epochs", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0).cast("long")
    )
    plan = saved(plan.withColumn("left", F.greatest(F.floor(F.col("budget") - F.col("full_epochs") * F.col("tokens") + 1e-6), F.lit(0)).cast("long")), "mixing")
    ordered = sized.join(plan.select(*LEVELS, "full_epochs", "left"), LEVELS).where("left > 0").withColumn("h", _seeded(seed, F.col("full_epochs")))
    ordered = ordered.withColumn("slice", F.shiftright("h", 64 - SLICES_BITS))
    slices = ordered.groupBy(*LEVELS, "slice").agg(F.sum("n_tokens").alias("n"), F.first("left").alias("left"))
    run = Window.partitionBy(*LEVELS).orderBy("slice")
    ends = slices.withColumn("before", F.sum("n").over(run) - F.col("n")).where("before < left AND left <= before + n")
    inside = ordered.drop("left").join(ends.select(*LEVELS, "slice", "left", "before"), [*LEVELS, "slice"])
    run = Window.partitionBy(*LEVELS).orderBy("h").rowsBetween(Window.unboundedPreceding, -1)
    inside = inside.withColumn("before", F.col("before") + F.coalesce(F.sum("n_tokens").over(run), F.lit(0)))
    # The last document is taken if the share is met more closely with it than without.
    taken = F.when(F.expr("before < left AND 2 * before + n_tokens <= 2 * left"), F.col("h"))
    lowest = -(1 << (SLICES_BITS - 1))
    earlier = F.when(F.col("slice") > lowest, F.shiftleft(F.col("slice"), 64 - SLICES_BITS) - 1)
    last = inside.groupBy(*LEVELS, "slice").agg(F.max(taken).alias("h")).select(*LEVELS, F.coalesce("h", earlier).alias("last_hash"))
    return saved(plan.join(last, LEVELS, "left").select(*LEVELS, "tokens", "budget", "full_epochs", "last_hash"), "mixing")


def with_copies(docs: DataFrame, leaf_shares: DataFrame, seed: int = 7) -> DataFrame:
    """``docs`` (with the levels) and copies: how often each document is used."""
    joined = docs.join(leaf_shares.select(*LEVELS, "full_epochs", "last_hash"), LEVELS, "left")
    more = F.coalesce(_seeded(seed, F.col("full_epochs")) <= F.col("last_hash"), F.lit(False)).cast("long")
    return joined.withColumn("copies", F.coalesce("full_epochs", F.lit(0)) + more).drop("full_epochs", "last_hash")


def placed(docs: DataFrame) -> DataFrame:
    """``docs`` with the tree's levels; a null language or source is a branch of its own."""
    named = {c: F.coalesce(F.col(c).cast("string"), F.lit("(none)")) for c in ("lang", "source")}
    return docs.withColumns({"domain": length_domain(), **named})


def mix_sources(docs: DataFrame, tokenizer: str | None = None, **options) -> DataFrame:
    """How often each document of ``docs`` (doc_id, text, lang, source) is used.

    Returns doc_id, domain, lang, source, n_tokens and copies (0: left out), one
    row per row of ``docs``. Options are those of ``shares``. A null text has no
    tokens; rows that share a doc_id are taken or left together; a leaf misses
    its share by at most half of one document.
    """
    sized = saved(with_tokens(placed(docs).select("doc_id", "text", *LEVELS), tokenizer), "mixing")
    seed = options.get("seed", 7)
    return with_copies(sized, shares(sized, **options), seed).select("doc_id", *LEVELS, "n_tokens", "copies")


def repeat_to_weights(docs: DataFrame, tokenizer: str | None = None, **options) -> DataFrame:
    """``docs`` with every row as often as its leaf's share asks for, and no other change."""
    sized = saved(with_tokens(placed(docs).select("doc_id", "text", *LEVELS), tokenizer), "mixing")
    rows = placed(docs.withColumn("row", F.struct(*[f"`{c}`" for c in docs.columns]))).select("row", "doc_id", *LEVELS)
    used = with_copies(rows, shares(sized, **options), options.get("seed", 7)).where("copies > 0")
    return used.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is used when large sources are toned down."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
