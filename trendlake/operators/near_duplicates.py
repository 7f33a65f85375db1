"""Near-duplicate word sets with MinHash and banded locality-sensitive hashing.

Identical word sets are collapsed first, so a template reused by thousands of
videos is hashed and compared once.  Candidate set pairs come from equal band
hashes and are verified with the exact Jaccard similarity; set pairs are only
then expanded to video pairs, and only between different channels.

Long texts in one language share many common words.  Bands of eight hashes keep such
pairs apart (at a similarity of 0.3 one pair in 300 becomes a candidate), and 46 of them
miss one pair in 5,000 at a similarity of 0.8 and one in ten billion at 0.9.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.session import checkpointed

# Functions of this module run inside Python tasks; pickling them by value means
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_BAND = 8
BANDS = 46
# One odd factor and one offset per hash function, and factors that fold a band's minimum hashes into one number.
FACTORS, OFFSETS, FOLDS = np.random.default_rng(1).integers(0, 2**64, (3, BANDS * ROWS_PER_BAND), np.uint64) | np.uint64(1)
WORDS_AT_ONCE = 1024


@F.pandas_udf(T.ArrayType(T.LongType()))
def band_buckets(hashes: pd.Series) -> pd.Series:
    """The bucket of each band for sets given by their words' 64-bit hashes."""
    def buckets(words: np.ndarray) -> np.ndarray:
        words = words.astype(np.int64).view(np.uint64)[:, None]
        least = np.min([(words[i:i + WORDS_AT_ONCE] * FACTORS + OFFSETS).min(axis=0)
                        for i in range(0, len(words), WORDS_AT_ONCE)], axis=0)
        return (least * FOLDS).reshape(BANDS, ROWS_PER_BAND).sum(axis=1).view(np.int64)
    return hashes.map(buckets)


def candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(ka < kb)`` of set keys that share a bucket and whose sizes allow a similarity of ``threshold``."""
    hashed = sets.where(F.size("words") > 0).select(
        "set_key", F.size("words").alias("n"), band_buckets(F.transform("words", lambda w: F.xxhash64(w))).alias("buckets"))
    bands = checkpointed(hashed).select("set_key", "n", F.explode("buckets").alias("bucket"))
    close = F.least("x.n", "y.n") / F.greatest("x.n", "y.n") >= threshold
    return (bands.alias("x").join(bands.alias("y"), "bucket")
                 .where((F.col("x.set_key") < F.col("y.set_key")) & close)
                 .select(F.col("x.set_key").alias("ka"), F.col("y.set_key").alias("kb")).distinct())


def near_duplicate_pairs(docs: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(id_a < id_b)`` on different channels with word-set Jaccard >= ``threshold``.

    ``docs`` has ``id``, ``channel_id`` and ``words`` (sorted distinct array).
    """
    keyed = docs.withColumn("set_key", F.substring(F.unhex(F.sha2(F.concat_ws(" ", "words"), 256)), 1, 16))
    keyed = checkpointed(keyed)
    sets = keyed.groupBy("set_key").agg(F.first("words").alias("words"))
    cand = candidate_pairs(sets, threshold)
    wa = sets.select(F.col("set_key").alias("ka"), F.col("words").alias("wa"))
    wb = sets.select(F.col("set_key").alias("kb"), F.col("words").alias("wb"))
    inter = F.size(F.array_intersect("wa", "wb"))
    sim = inter / (F.size("wa") + F.size("wb") - inter)
    verified = (cand.join(wa, "ka").join(wb, "kb").select("ka", "kb", sim.cast("double").alias("similarity"))
                    .where(F.col("similarity") >= threshold))
    same = sets.select(F.col("set_key").alias("ka"), F.col("set_key").alias("kb"),
                       F.lit(1.0).alias("similarity"))
    set_pairs = verified.unionByName(same)

    groups = keyed.select("set_key", "channel_id").distinct()
    ga = groups.select(F.col("set_key").alias("ka"), F.col("channel_id").alias("ca"))
    gb = groups.select(F.col("set_key").alias("kb"), F.col("channel_id").alias("cb"))
    group_pairs = (set_pairs.join(ga, "ka").join(gb, "kb")
                            .where(F.col("ca").isNull() | F.col("cb").isNull()
                                   | (F.col("ca") != F.col("cb")))
                            .where((F.col("ka") != F.col("kb")) | (F.col("ca") < F.col("cb"))))
    ma = keyed.select(F.col("set_key").alias("ka"), F.col("channel_id").alias("ca"), F.col("id").alias("xa"))
    mb = keyed.select(F.col("set_key").alias("kb"), F.col("channel_id").alias("cb"), F.col("id").alias("xb"))
    pairs = group_pairs.join(ma, ["ka", "ca"]).join(mb, ["kb", "cb"])
    return pairs.select(F.least("xa", "xb").alias("id_a"), F.greatest("xa", "xb").alias("id_b"), "similarity")
