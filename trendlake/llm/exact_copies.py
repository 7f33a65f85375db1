"""Exact dedup through an extendible-hash index on shared files.

The index holds one entry per distinct text, filed by the leading bits of the text's SHA-256.
The directory doubles until no bucket is overfull; each bucket is a folder, written by the
tasks that own its range of keys.  Documents find their entry by the hash slot and then by
comparing digest bytes along the slot's chain.  Texts themselves are never shuffled.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.llm.storage import new_folder, read_table, stored

#: Distinct texts that a bucket holds before it is split.
BUCKET_ENTRIES = 1_000_000
#: Bits of the hash that name a slot; texts that share a slot form a chain.
SLOT_BITS = 60


def folded(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def text_digest(text: Column) -> Column:
    """SHA-256 of the folded text in UTF-8, as lower-case hex."""
    return F.sha2(folded(text), 256)


def _slot(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, SLOT_BITS // 4), 16, 10).cast("long")


def _bucket(slot: Column, depth: Column) -> Column:
    """Name of a bucket: the first ``depth`` bits of the slot, with the depth before them."""
    return F.concat_ws("-", depth, F.expr("shiftright(slot, {0} - depth)".format(SLOT_BITS)))


def split_directory(entries: DataFrame, bucket_entries: int) -> DataFrame:
    """The directory: for each cell of the deepest level, the ``depth`` of its bucket.

    Level by level, a bucket with more than ``bucket_entries`` entries is halved by its next
    bit.  One count per cell of the deepest level serves all levels.  Hashes are even, so two
    levels beyond the mean load are enough; a bucket there is not halved again.
    """
    deepest = 2 + max(0, math.ceil(math.log2(max(1, entries.count()) / bucket_entries)))
    cells = entries.groupBy(F.shiftright("slot", SLOT_BITS - deepest).alias("cell")).agg(F.count("*").alias("n"))
    levels = cells.select("cell", "n", F.explode(F.sequence(F.lit(0), F.lit(deepest))).alias("depth"))
    load = F.sum("n").over(Window.partitionBy("depth", F.expr(f"shiftright(cell, {deepest} - depth)")))
    fits = (load <= bucket_entries) | (F.col("depth") == deepest)
    return (levels.select("cell", "depth", fits.alias("fits")).where("fits")
            .groupBy("cell").agg(F.min("depth").alias("depth"), F.lit(deepest).alias("deepest")))


def build_index(digests: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Write the index of ``digests`` (``doc_id``, ``digest``) to the shared folder and return it.

    One row per slot: ``bucket``, ``slot`` and ``chain``, the entries of the slot with ``digest``,
    ``keep_id`` (the largest id) and ``group_size``.
    """
    entries = stored(digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                     .withColumn("slot", _slot(F.col("digest"))), "entries")
    directory = split_directory(entries, bucket_entries)
    deepest = directory.agg(F.max("deepest")).first()[0] or 0
    filed = (entries.withColumn("cell", F.shiftright("slot", SLOT_BITS - deepest))
             .join(F.broadcast(directory), "cell")  # at most 8 cells for each full bucket
             .withColumn("bucket", _bucket(F.col("slot"), F.col("depth"))))
    chains = filed.groupBy("bucket", "slot").agg(
        F.sort_array(F.collect_list(F.struct("digest", "keep_id", "group_size"))).alias("chain"))
    path = new_folder(digests.sparkSession, "index")
    chains.repartitionByRange("slot").write.partitionBy("bucket").parquet(path)
    return digests.sparkSession.read.schema(chains.schema).parquet(path)


def find_copies(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """For every document, the one that stays of its group of equal texts.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.  Texts are equal when
    identical after lower-casing A-Z; null counts as empty.  The largest id stays; a null id
    stays only when its group has no other.  Rows that repeat id and text each count in
    ``group_size`` and share the id's decision.
    """
    digests = stored(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    index = build_index(digests, bucket_entries)
    found = digests.withColumn("slot", _slot(F.col("digest"))).join(index, "slot")
    entry = F.filter("chain", lambda e: e["digest"] == F.col("digest"))[0]
    return (found.select("doc_id", "digest", entry.alias("entry"))
            .select("doc_id", "entry.keep_id", "entry.group_size",
                    F.col("doc_id").eqNullSafe(F.col("entry.keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def distinct_documents(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """The documents that stay, with their own columns; of rows that repeat id and text, one."""
    winners = (find_copies(docs, bucket_entries).where("kept").select(F.col("doc_id").alias("id"), "text_sha256").distinct())
    keyed = docs.select(F.struct("*").alias("row"), text_digest(F.col("text")).alias("digest"))
    same = (keyed["digest"] == winners["text_sha256"]) & keyed["row.doc_id"].eqNullSafe(winners["id"])
    once = Window.partitionBy("text_sha256", "id").orderBy(F.lit(0))
    return (keyed.join(winners, same).withColumn("nth", F.row_number().over(once)).where("nth = 1").select("row.*"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts in the ``documents`` table, one row per document."""
    return find_copies(read_table(spark, root, "documents"))
