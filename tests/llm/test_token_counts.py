"""Token counts by overlapping chunks equal those of whole texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from trendlake.llm import token_counts

SCHEMA = "doc_id long, text string, n_tokens string, key int, part string, piece string"


@pytest.fixture(scope="module")
def model():
    return token_counts.model_file()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: plain and odd ones, runs without any space, and characters the model doesn't know."""
    rng = random.Random(7)
    letters = "abcdefgh  ▁\n é漢字𝒳🙂\0<s>"
    return [None, "", " ", "▁", "a", "<s> hi </s>", "x" * 5000, "ab" * 3000, "é" * 700, "🙂" * 400, "字" * 900, " " * 3000, "▁ " * 900,
            "word " * 800, *["".join(rng.choices(letters, k=rng.choice([5, 300, 2500]))) for _ in range(40)],
            "".join(rng.choices("aeinrst", k=6000)), "".join(rng.choices("xy", k=6000))]


@pytest.mark.parametrize("step, overlap", [(token_counts.CHUNK_BYTES, token_counts.OVERLAP_BYTES), (200, 40), (64, 8)])
def test_counts_equal_those_of_whole_texts(spark, model, texts, step, overlap):
    rows = [(i, text, "own", 1, "own", "own") for i, text in enumerate(texts)]
    rows += [rows[6], rows[6], (None, "no id", "own", 1, "own", "own"), (3, "same id", "own", 1, "own", "own")]
    processor = SentencePieceProcessor(model_proto=model)
    expected = Counter((row[0], len((row[1] or "").encode()), len(processor.encode(row[1] or ""))) for row in rows)
    found = token_counts.count_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3), model, step, overlap)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens"]
    assert Counter(map(tuple, found.collect())) == expected


def test_most_texts_are_spliced_without_wider_overlaps(spark, model):
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("aeinrst", k=rng.randint(1, 9))) for _ in range(3000)) for _ in range(5)]
    frame = spark.createDataFrame([(str(i).encode(), len(t), t) for i, t in enumerate(texts)], "key binary, n_bytes long, text string")
    found = {r.key: r.n_tokens for r in token_counts.count_long(frame, model, 1000, 60).collect()}
    processor = SentencePieceProcessor(model_proto=model)
    assert found == {str(i).encode(): len(processor.encode(t)) for i, t in enumerate(texts)}


def test_no_texts(spark, model):
    assert token_counts.count_tokens(spark.createDataFrame([], SCHEMA), model).collect() == []
