"""Token counts of whole texts, however long, with a piece model that merges neighbouring pieces.

Short texts are encoded in one go.  A long text is cut into chunks that overlap, and the chunks are
encoded in different tasks.  Two neighbouring chunks are spliced at a token that both of them have at
the same place of the overlap.

Why that place is safe: the model joins neighbouring pieces, best pair first, and never parts them again.
An edge between two tokens was therefore never joined across, so what lies left and right of it was encoded
as if it stood alone.  Let both chunks have the token ``v`` at one place, with ``u`` before it in the
left chunk.  Joining across the edge ``u|v`` would take the same pair of pieces in the whole text as in the
left chunk, where it didn't happen.  So the whole text has the left chunk's tokens up to ``v`` and the
right chunk's tokens after it.

Where an overlap has no such token, the text is cut again into longer chunks with wider overlaps, in the end into
one chunk that holds all of it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm.batches import slices
from trendlake.llm.storage import read_table, stored

MODEL_FILE = "piece_bpe_32k.model"
#: Bytes from one chunk's start to the next one's, and bytes that a chunk reaches into the next one.
CHUNK_BYTES, OVERLAP_BYTES = 1 << 16, 1 << 8
#: Each further cut of a text that couldn't be spliced multiplies both by this.
WIDENING = 8
#: Texts with more tokens than this are over the limit of :func:`document_token_counts`.
TOKEN_LIMIT = 4096
#: A token in an overlap is one number: its start times this, plus its length.
SPAN = 1 << 10


def load_model(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def piece_lengths(processor) -> np.ndarray:
    """UTF-8 bytes of text that each id stands for; the model writes a space as U+2581."""
    return np.array([1 if processor.is_byte(i) else len(processor.id_to_piece(i).replace("▁", " ").encode())
                     for i in range(processor.get_piece_size())], np.int64)


def whole_characters(piece: bytes) -> tuple[int, str]:
    """The text of ``piece`` without characters cut at either end, and the bytes left out before it."""
    skipped = next((i for i, byte in enumerate(piece[:4]) if byte & 0xC0 != 0x80), 0)
    return skipped, piece[skipped:].decode(errors="ignore")


def splice_tokens(processor, lengths: np.ndarray, piece: bytes, step: int, overlap: int) -> tuple[int, list[int], list[int]]:
    """Number of tokens of one chunk, those before ``overlap`` and those from ``step`` on.

    The last two are numbers (see SPAN) with places counted from where the overlap starts.
    """
    skipped, text = whole_characters(piece)
    # A literal U+2581 is encoded as a space is, but is longer.  In front of a text the model puts a space.
    ids = np.array(processor.encode(text.replace("▁", " "), num_threads=1), np.int64)
    sizes = lengths[ids]
    if "▁" in text:
        sizes = literal_sizes(text, sizes)
    starts = np.cumsum(sizes) - sizes + skipped - 1
    spans = starts * SPAN + sizes
    return len(ids), spans[starts < overlap].tolist(), (spans[starts >= step] - step * SPAN).tolist()


def literal_sizes(text: str, sizes: np.ndarray) -> np.ndarray:
    """``sizes`` of the tokens of a text in which some spaces were U+2581, which takes three bytes."""
    real = np.frombuffer((" " + text).replace("▁", "\0").encode(), np.uint8)
    shown = np.frombuffer((" " + text.replace("▁", " ")).encode(), np.uint8)
    extra = np.concatenate([[0], np.cumsum(np.where((real == 0) & (shown == 32), 2, 0))])
    ends = np.cumsum(sizes)
    return sizes + extra[ends] - extra[ends - sizes]


def count_long(texts: DataFrame, model: bytes, step: int, overlap: int) -> DataFrame:
    """Number of tokens of each text by overlapping chunks: ``key`` and ``n_tokens``, null where splicing failed.

    ``texts`` has ``key``, ``n_bytes`` and ``text``; equal texts share a key.
    """
    # The last chunk is longer than an overlap, so that it can hold a common token.
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.col("n_bytes") - overlap - 1) / step)).cast("int"))
    # Copies of a text are removed in the tasks that cut it, before its chunks travel.
    chunks = (texts.select("key", F.col("text").cast("binary").alias("whole"), F.explode(starts).alias("part"))
              .select("key", "part", F.substring("whole", F.col("part") * step + 1, F.lit(step + overlap)).alias("piece"))
              .dropDuplicates(["key", "part"]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = load_model(model)
        lengths = piece_lengths(processor)
        for batch in slices(batches, 2):
            found = [splice_tokens(processor, lengths, piece, step, overlap) for piece in batch.column(2).to_pylist()]
            counts, heads, tails = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(heads, pa.list_(pa.int64())),
                 pa.array(tails, pa.list_(pa.int64()))], ["key", "part", "n", "head", "tail"])

    encoded = stored(chunks.mapInArrow(encode, "key binary, part int, n long, head array<long>, tail array<long>"), "chunk-tokens")
    left = encoded.select("key", F.col("part") + 1, "tail").toDF("key", "part", "before")
    spliced = encoded.join(left, ["key", "part"], "left").withColumn(
        "common", F.try_element_at(F.array_intersect("before", "head"), F.lit(1)))
    # The left chunk's tokens after the common one go, and the right chunk's up to and with it.
    extra = F.size("before") - F.array_position("before", F.col("common")) + F.array_position("head", F.col("common"))
    lost = (F.col("part") > 0) & F.col("common").isNull()
    return (spliced.groupBy("key")
            .agg(F.sum(F.col("n") - F.when(F.col("part") > 0, extra).otherwise(0)).alias("n_tokens"), F.bool_or(lost).alias("lost"))
            .select("key", F.when(~F.col("lost"), F.col("n_tokens")).alias("n_tokens")))


def count_tokens(docs: DataFrame, model: bytes, step: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES) -> DataFrame:
    """Tokens of every whole text: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``, row for row.

    ``model`` is the content of a piece model's file.  The count equals that of the whole text encoded in one
    go, without begin and end marks.  A null text counts as empty and has no tokens.  Repeated rows stay, other
    columns are ignored, an empty table gives no rows.  Texts of up to ``step`` bytes are encoded whole.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("n_bytes", F.octet_length("text").cast("long"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = load_model(model)
        for batch in slices(batches, 1):
            ids = processor.encode(batch.column(1).to_pylist(), num_threads=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(map(len, ids), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    short = texts.where(F.col("n_bytes") <= step).mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    long = texts.where(F.col("n_bytes") > step).withColumn("key", F.unhex(F.sha2("text", 256)))
    found = stored(count_long(long, model, step, overlap), "token-counts")
    counted, lost = found, found.where(F.col("n_tokens").isNull())
    while not lost.isEmpty():
        step, overlap = step * WIDENING, overlap * WIDENING
        found = stored(count_long(long.join(lost.select("key"), "key", "left_semi"), model, step, overlap), "token-counts")
        counted, lost = counted.union(found), found.where(F.col("n_tokens").isNull())
    counted = counted.where(F.col("n_tokens").isNotNull())
    return short.union(long.select("doc_id", "n_bytes", "key").join(counted, "key").select("doc_id", "n_bytes", "n_tokens"))


def model_file(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """Content of a model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each text in ``documents``, and whether it has more than TOKEN_LIMIT tokens."""
    counts = count_tokens(read_table(spark, root, "documents"), model_file())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
