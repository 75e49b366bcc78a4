"""Subword ids against those of the ``sentencepiece`` library."""

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cumulus.llm.pieces import MODEL_FILE, decode_ids, encode_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def made_up_texts(library, count):
    draw = random.Random(7)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.vocab_size())]
    kinds = [
        lambda: "".join(draw.choices(pieces, k=draw.randint(1, 12))),
        lambda: "".join(draw.choices("abe  1\n▁é漢😀\x00\t ", k=draw.randint(1, 40))),
        lambda: " " * draw.randint(0, 70) + draw.choice(pieces) + " " * draw.randint(0, 40),
        lambda: "".join(draw.choices("aeinrst", k=draw.randint(1, 90))),
    ]
    return [draw.choice(kinds)() for _ in range(count)]


def test_same_ids_and_texts_as_the_library(spark, library):
    texts = made_up_texts(library, 4000) + ["", None, " ", "<s> </s> <unk> <0x41>", "word " * 30_000, "ab" * 20_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, ids string")
    encoded = encode_texts(docs, MODEL)
    rows = encoded.withColumn("decoded", decode_ids(spark, F.col("ids"), MODEL)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == library.encode(texts[r.doc_id] or "")
        assert r.decoded == library.decode(r.ids)


def test_decoding_any_ids(spark, library):
    draw = random.Random(5)
    lists = [[draw.choice([draw.randrange(3, 300), draw.randrange(3, 32_000)]) for _ in range(draw.randint(0, 8))] for _ in range(3000)]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate([*lists, None])], "n int, ids array<int>")
    decoded = {r.n: r.text for r in rows.select("n", decode_ids(spark, F.col("ids"), MODEL).alias("text")).collect()}
    assert decoded.pop(len(lists)) is None
    assert [decoded[i] for i in range(len(lists))] == [library.decode(x) for x in lists]


def test_empty_table(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id bigint, text string"), MODEL).collect() == []
