"""Piece ids and decoded texts are those of the sentencepiece library."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import pytest
import sentencepiece
from pyspark.sql import functions as F

from starmart.llm.pieces import decode, encode, round_trip_documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Parts of made-up texts: joined letters, spaces of all kinds, bytes without a piece, special strings.
PARTS = ["a", "th", "ing", " The", " ", "  ", " " * 17, "▁", "=" * 9, "0", "é", "中", "中国", "一个", "\n", "\t", "\0"]
PARTS += ["😀", "<s>", "</s>", "<0x0A>", "　", "�", "\r", ").", "ö", "──", "و", "Ж"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_odd_texts_are_encoded_as_by_the_library(spark, library):
    draw = random.Random(7)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 16))) for _ in range(20_000)]
    texts += [None, "", "=" * 100_001, "ab" * 60_000, "中" * 50_000, " " * 40_000, "x " * 700_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    coded = rows.select("n", "text", encode("text", MODEL).alias("ids"))
    for row in coded.select("*", decode("ids", MODEL).alias("decoded")).toLocalIterator():
        assert row.ids == library.encode(row.text or ""), (row.text or "")[:200]
        assert row.decoded == library.decode(row.ids)


def test_any_ids_are_decoded_as_by_the_library(spark, library):
    draw = random.Random(8)
    # Many byte pieces, so that broken characters come up too.
    arrays = [[draw.randrange(draw.choice([4, 260, 32_000])) for _ in range(draw.randint(0, 7))] for _ in range(20_000)]
    rows = spark.createDataFrame([(a,) for a in arrays], "ids array<int>").select("ids", decode("ids", MODEL).alias("text"))
    for row in rows.toLocalIterator():
        assert row.text == library.decode(row.ids), row.ids


def test_stored_documents_match_the_library(spark, library, odd_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    found = {r.doc_id: r for r in round_trip_documents(spark, odd_dir).collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = library.encode(text)
        row = found[doc_id]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == sha256(library.decode(ids).encode()).hexdigest()


def test_an_empty_table_gives_an_empty_one(spark):
    none = spark.createDataFrame([], "text string").select(encode("text", MODEL).alias("ids"))
    assert none.select(F.size("ids"), decode("ids", MODEL)).count() == 0
