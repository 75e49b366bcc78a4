"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cumulus.llm.statistics import held_out
from cumulus.llm.text import LOWER, text_chunks
from cumulus.sources.tables import read_table

ORDERS = (1, 2, 3)
BUCKET_BITS = 16
SMOOTHING = 0.5
UNKNOWN = "und"
#: Count tables a task holds before it passes them on (each 512 KB).
TABLES_HELD = 64

_LETTER = re.compile(r"[^\W\d_]")
_STEPS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def _characters(data: np.ndarray, offsets: np.ndarray) -> tuple[str, np.ndarray]:
    """The chunk as one string, A-Z as a-z, and each text's first character."""
    heads = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    return LOWER[data].tobytes().decode("utf-8", "replace"), heads[offsets]


def _grams(characters: str, starts: np.ndarray):
    """Per n-gram order: the bucket of each gram, and where each text's grams begin and end."""
    points = np.frombuffer(characters.encode("utf-32-le", "surrogatepass"), np.uint32)
    rolled = np.zeros(len(points), np.uint32)
    for order in ORDERS:
        rolled = rolled[: len(points) - order + 1] + (points[order - 1 :] + np.uint32(1)) * _STEPS[order - 1]
        mixed = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        ends = np.maximum(starts[1:] - order + 1, starts[:-1])
        yield (mixed >> np.uint32(32 - BUCKET_BITS)).astype(np.int64), np.minimum(starts[:-1], len(mixed)), np.minimum(ends, len(mixed))


def _has_letter(characters: str, a: int, b: int) -> bool:
    return any(m[0].isalpha() for m in _LETTER.finditer(characters, a, b))


def _count(batches):
    """Rows (lang, bucket, n); bucket -1 counts documents."""
    tables: dict[str, np.ndarray] = {}

    def rows():
        for lang, table in tables.items():
            at = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at - 1, pa.int32()), pa.array(table[at])], ["lang", "bucket", "n"]
            )
        tables.clear()

    for part, data, offsets in text_chunks(batches):
        characters, starts = _characters(data, offsets)
        langs = part.column("lang").to_pylist()
        codes = {lang: k for k, lang in enumerate(dict.fromkeys(langs))}
        for lang in codes:
            tables.setdefault(lang, np.zeros((1 << BUCKET_BITS) + 1, np.int64))
        of_text = np.array([codes[lang] for lang in langs])
        for buckets, a, b in _grams(characters, starts):
            owner = np.repeat(of_text, b - a)
            place = np.arange(len(owner)) + np.repeat(a - np.r_[0, np.cumsum(b - a)[:-1]], b - a)
            for lang, k in codes.items():
                tables[lang][1:] += np.bincount(buckets[place[owner == k]], minlength=1 << BUCKET_BITS)
        for lang in langs:
            tables[lang][0] += 1
        if len(tables) > TABLES_HELD:
            yield from rows()
    yield from rows()


def fit_languages(docs: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The languages, their log priors and the matrix of log probabilities (languages x buckets),
    from every row of ``docs`` (``text``, ``lang``; NULL languages are left out)."""
    counts = (
        docs.where("lang is not null").select("text", "lang")
        .mapInArrow(_count, "lang string, bucket int, n bigint")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    langs = sorted(counts["lang"].unique())
    matrix = np.zeros((len(langs), (1 << BUCKET_BITS) + 1))
    matrix[np.searchsorted(langs, counts["lang"].to_numpy(str)) if langs else [], counts["bucket"].to_numpy(int) + 1] = counts["n"]
    prior = np.log(matrix[:, 0] / max(matrix[:, 0].sum(), 1))
    grams = matrix[:, 1:] + SMOOTHING
    return langs, prior, np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32)


def identify_languages(docs: DataFrame, split: int = 3, remainder: int = 1) -> DataFrame:
    """Per document ``doc_id, held_out, lang_pred, score``.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``.  The model learns from all documents but the
    held-out ones (CRC-32 of the id modulo ``split`` is ``remainder``); a prediction uses the whole
    text and nothing else.  ``score`` is the posterior probability of ``lang_pred``.  A text that is
    NULL or has no letter gets ``und`` and 0, and so does every text if there is nothing to learn
    from.  The broadcast matrix has 65,536 numbers per language, whatever the size of the corpus."""
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", "lang", held_out(split, remainder).alias("held_out"))
    langs, prior, matrix = fit_languages(docs.where("not held_out"))
    model = docs.sparkSession.sparkContext.broadcast((langs, prior, matrix))

    def predict(batches):
        langs, prior, matrix = model.value
        for part, data, offsets in text_chunks(batches):
            characters, starts = _characters(data, offsets)
            scores = np.tile(prior, (part.num_rows, 1)).T
            for buckets, a, b in _grams(characters, starts):
                for row, table in zip(scores, matrix, strict=True):
                    sums = np.r_[0.0, np.cumsum(table[buckets], dtype=np.float64)]
                    row += sums[b] - sums[a]
            known = np.array([bool(langs) and _has_letter(characters, a, b) for a, b in zip(starts[:-1], starts[1:], strict=True)], bool)
            best, share = np.zeros(part.num_rows, int), np.zeros(part.num_rows)
            if langs:
                best = scores.argmax(axis=0)
                share = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("held_out"),
                    pa.array([langs[k] if ok else UNKNOWN for k, ok in zip(best, known, strict=True)], pa.string()),
                    pa.array(np.where(known, share, 0.0)),
                ],
                ["doc_id", "held_out", "lang_pred", "score"],
            )

    return docs.drop("lang").mapInArrow(predict, "doc_id bigint, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of every text of the ``documents`` table."""
    return identify_languages(read_table(spark, source, "documents"))
