"""Quality rules and a likelihood-ratio filter, in built-in expressions only.

The filter compares two multinomials over hashed words: one counted over a
trusted target, one over the whole raw corpus. A text has two scores, both mean
log-likelihood ratios: over all its words, so length does not matter, and over
its worst passage, as a few words can spoil a long text. Every text is held
against the same two thresholds, set by trusted texts that were not counted.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restledger.llm.tables import saved

BUCKETS = 1 << 18
# Words of a passage.
PASSAGE = 20
# Occurrences in proportion to both totals added to every bucket, which draw the
# ratios of rare words to 0.
SMOOTHING = 5
# The ratios are handed over as text of this width each, 2**PACK_BITS to a pack.
WIDTH, PACK_BITS = 8, 8

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RATIOS = ["ratio", "worst_ratio"]

_WORDS = r"filter(split(coalesce(text, ''), '[\\x20\\x09-\\x0D]+'), w -> w <> '')"
# Lowest sum over PASSAGE words in a row; words before the text count 0.
_WORST = f"""
aggregate(
  transform(word_ratios, (x, i) -> x - coalesce(get(word_ratios, i - {PASSAGE}), 0D)),
  struct(0D AS passage, 0D AS lowest),
  (s, x) -> struct(s.passage + x AS passage, least(s.lowest, s.passage + x) AS lowest),
  s -> s.lowest)
"""
# Each window of three words as one number: hash bits above, its place below.
_WINDOWS = """
sort_array(transform(
  if(n_words < 3, array(), sequence(0, n_words - 3)),
  i -> shiftleft(shiftright(xxhash64(words[i], words[i + 1], words[i + 2]), place_bits), place_bits) + i))
"""
# Places of windows equal to a neighbour in that order.
_REPEATED = """
sort_array(filter(transform(windows, (x, i) ->
  if(shiftright(x, place_bits) = shiftright(get(windows, i - 1), place_bits)
     OR shiftright(x, place_bits) = shiftright(get(windows, i + 1), place_bits),
     x - shiftleft(shiftright(x, place_bits), place_bits), NULL)), p -> p IS NOT NULL))
"""


def _bucket(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(BUCKETS))


def computed_once(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with ``columns`` passed through a generator of one row. The optimiser
    copies a column's expression into filters on it, and inside a lambda such a
    copy runs once per word; it does not look through a generator."""
    rest = [c for c in df.columns if c not in columns]
    return df.select(*[f"`{c}`" for c in rest], F.inline(F.array(F.struct(*columns))))


def measures(docs: DataFrame) -> DataFrame:
    """``docs`` with words, n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words (words in three-word windows found twice or more)."""
    df = docs.withColumn("words", F.expr(_WORDS)).withColumn("n_words", F.size("words").cast("long"))
    df = df.withColumn("place_bits", F.length(F.bin("n_words"))).withColumn("windows", F.expr(_WINDOWS))
    df = df.withColumn("repeated", F.expr(_REPEATED))
    lines = F.expr(r"filter(split(coalesce(text, ''), '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')")
    covered = "aggregate(zip_with(repeated, slice(repeated, 2, greatest(size(repeated), 1)), (a, b) -> least(3L, coalesce(b - a, 3L))), 0L, (s, x) -> s + x)"
    return df.withColumns(
        {
            "word_chars": F.length(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace(F.coalesce("text", F.lit("")), r"[^#*$%&|<>]+", "")).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            "n_repeat_words": F.expr(covered),
        }
    ).drop("windows", "repeated", "place_bits")


def examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Words of every trusted document (quality 1, not toxic) as bucket numbers, and
    held_out: about every third, by a hash of its id, is held out of the counts."""
    good = labels.where("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL").select("doc_id").distinct()
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    # Numbers are smaller to shuffle than texts. The ids grow with the corpus, so
    # they are not sent whole to every executor.
    words = docs.select("doc_id", F.transform(F.expr(_WORDS), _bucket).alias("words"))
    return words.join(good.hint("merge"), "doc_id").select(held_out.alias("held_out"), "words")


def _counted(buckets: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the column ``bucket``."""
    counts = buckets.groupBy("bucket").count().toArrow()
    total = np.zeros(BUCKETS)
    total[counts["bucket"].to_numpy()] = counts["count"].to_numpy()
    return total


def weights(docs: DataFrame, trusted: DataFrame) -> Column:
    """Log-likelihood ratio of every bucket, target against raw corpus, as one
    constant array of packs, which ``scored`` reads.

    The target is every row of ``trusted`` not held out; the raw corpus is
    every document.
    """
    raw = _counted(docs.select(F.explode(F.expr(_WORDS)).alias("w")).select(_bucket(F.col("w")).alias("bucket")))
    target = _counted(trusted.where("NOT held_out").select(F.explode("words").alias("bucket")))
    ratios = np.zeros(BUCKETS)
    if target.any():  # else no target to compare with: every text is alike
        share = target.sum() / raw.sum()
        ratios = np.log((target / share + SMOOTHING) / (raw + SMOOTHING))
    # Spark writes an array of numbers out in every description of a plan and keeps
    # these for long: megabytes a query. Of binary packs it writes only a short name.
    text, size = "".join(f"{x:{WIDTH}.3f}" for x in ratios).encode(), WIDTH << PACK_BITS
    return F.array(*[F.lit(text[i : i + size]) for i in range(0, len(text), size)])


def _ratio(packs: Column, bucket: Column) -> Column:
    place = bucket.bitwiseAND((1 << PACK_BITS) - 1) * WIDTH + 1
    return F.substring(F.get(packs, F.shiftright(bucket, PACK_BITS)), place, F.lit(WIDTH)).cast("string").cast("double")


def scored(docs: DataFrame, ratios: Column, bucket=_bucket) -> DataFrame:
    """``docs``, which has words, with ratio, the mean over the text's words, and
    worst_ratio, the mean over its worst passage, 0 at most. ``bucket`` gives the
    bucket of a word."""
    df = docs.withColumn("word_ratios", F.transform(F.transform("words", bucket), lambda b: _ratio(ratios, b)))
    total = F.aggregate("word_ratios", F.lit(0.0), lambda total, x: total + x)
    df = df.withColumn("ratio", F.when(F.size("words") > 0, total / F.size("words")).otherwise(0.0))
    return df.withColumn("worst_ratio", F.expr(_WORST) / PASSAGE).drop("word_ratios")


def least(trusted: DataFrame, ratios: Column) -> list[float]:
    """The lowest ``RATIOS`` to keep, from all held-out trusted texts of 50 words or
    more: their 1% quantile, less a quarter of its distance from the median, less
    1 / their number, as few texts say little about the lowest scores.

    Scores are rounded to four decimals, so that quantiles come from a bounded
    number of different values, however many texts there are.
    """
    known = scored(trusted.where("held_out AND size(words) >= 50"), ratios, lambda bucket: bucket)
    quantiles = [F.percentile(F.round(name, 4), F.array(F.lit(0.01), F.lit(0.5))) for name in RATIOS]
    n, *found = known.agg(F.count("*"), *quantiles).first()
    return [low - (middle - low) / 4 - 1 / max(n, 1) for low, middle in (q or (0.0, 0.0) for q in found)]


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with the measures above, base_failed, ratio, worst_ratio and kept.

    A text fails the base rules with fewer than 50 words, or when more than half
    of its words lie in repeated three-word windows. Otherwise it is kept if
    neither ratio is below what ``least`` allows, given trusted texts of 50 words
    or more that were held out of the counts. ``labels`` is doc_id, quality, toxic.
    Null and empty texts have no words and fail; rows are judged one by one, so
    repeated rows are judged alike; without trusted examples every ratio is 0.
    Windows are compared by 64-bit hashes less the bits that number the text's
    words.
    """
    trusted = saved(examples(docs, labels), "trusted-words")
    ratios = weights(docs, trusted)
    limits = least(trusted, ratios)
    df = computed_once(scored(measures(docs), ratios).drop("words"), [*MEASURES, *RATIOS])
    df = df.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    passed = [F.col(name) >= limit for name, limit in zip(RATIOS, limits)]
    return df.withColumn("kept", ~F.col("base_failed") & passed[0] & passed[1])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    columns = ["doc_id", *MEASURES, "base_failed", "kept", "ratio"]
    return judge_quality(docs.select("doc_id", "text"), labels).select(*columns)
