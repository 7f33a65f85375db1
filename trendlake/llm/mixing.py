"""Mixing of sources to target weights.

Every document has a fixed place in the hash order of its source.  A budget of words becomes
a threshold in that order, found with nested histograms, so the mix is a filter: nothing is
sorted, and the same documents give the same mix each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm.storage import read_table, stored
from trendlake.llm.thresholds import cut_points, hashed_key
from trendlake.operators.ranking import global_rank

#: A word is a run of characters other than the space and the controls from tab to return.
WORD = r"[^\x20\x09-\x0D]+"
#: Relative weights of the sources in order of their names, repeated as needed.
WEIGHTS = (3, 1, 2)
#: Words of the whole mix, relative to the words of all documents.
SHARE = 1.5
#: A document appears at most this often.
MOST_COPIES = 2


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, most_copies: int) -> DataFrame:
    """Add ``target``, the words to take from each source, to ``sources`` (``weight``, ``source_size``).

    A source gets its weight's part of all words times ``share``, but never more than
    ``most_copies`` times what it has; the excess goes to the other sources by weight.
    """
    full = F.col("source_size") * most_copies
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        # The level only rises, and each rise fills at least one more source.
        filled = F.col("weight") * level > full
        held, open_weight = sources.agg(F.coalesce(F.sum(F.when(filled, full)), F.lit(0)),
                                        F.coalesce(F.sum(F.when(~filled, F.col("weight"))), F.lit(0))).first()
        if not open_weight or (budget - held) / open_weight <= level:
            return sources.withColumn("target", F.when(filled, full).otherwise(F.col("weight") * level).cast("double"))
        level = (budget - held) / open_weight


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                most_copies: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``.

    Also returned is ``place``, the document's fixed place, from which ``copies`` follows.  A null
    text has no words.  A null source is a source of its own, after all others.  Rows that repeat
    id and text share one place, and so one decision.  An empty table gives an empty mix.
    """
    sized = stored(docs.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("~")).alias("grp"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("weight"),
        hashed_key("doc_id", "text").alias("key")), "sizes")
    totals = sized.groupBy("grp").agg(F.sum("weight").alias("source_size"))
    ranked = global_rank(totals, [F.col("grp")], "number")
    turn = F.array(*[F.lit(w) for w in weights])[(F.col("number") - 1) % len(weights)]
    targets = stored(source_targets(stored(ranked.withColumn("weight", turn), "sources"), weights, share, most_copies)
                     .select("grp", "source_size", "target"), "targets")
    # The n-th copies of a source's documents share what the earlier copies leave of its target.
    budgets = targets.select("grp", "target", "source_size", F.explode(F.sequence(F.lit(1), F.lit(most_copies))).alias("part")
                             ).select("grp", "part", F.greatest(F.lit(0.0), F.least(
                                 F.col("source_size").cast("double"),
                                 F.col("target") - (F.col("part") - 1) * F.col("source_size"))).alias("budget"))
    cuts = cut_points(sized, budgets).groupBy("grp").agg(F.collect_list("cut").alias("cuts"))
    plan = stored(targets.join(cuts, "grp", "left"), "plan")
    copies = F.coalesce(F.size(F.filter("cuts", lambda cut: F.col("key") < cut)), F.lit(0))
    return (sized.join(plan, "grp")
            .select("doc_id", F.col("weight").alias("size"), "source_size", "target", copies.alias("copies"),
                    (F.col("weight") * copies).alias("taken"), F.col("key").alias("place")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with their own columns, each row as often as the mix takes it."""
    decided = mix_sources(docs, **options).select(
        F.col("doc_id").alias("id"), "place", "copies").dropDuplicates(["id", "place"])
    keyed = docs.select(F.struct("*").alias("row"), hashed_key("doc_id", "text").alias("spot"))
    return (keyed.join(decided, keyed["row.doc_id"].eqNullSafe(decided["id"]) & (keyed["spot"] == decided["place"]))
            .where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("row.*"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of the ``documents`` table: words of each document, of its source, and words taken."""
    return mix_sources(read_table(spark, root, "documents")).drop("place")
