"""Counts that describe a text: sizes, symbols, case, repeated lines and repeated word windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cumulus.llm.text import LOWER, Words, mix, run_hashes, shingles, split_words, text_chunks

#: Words in a window that counts as repeated.
WINDOW = 8

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))
_POINT = np.isin(np.arange(256), list(b".,;:!?"))
_STOP = np.isin(np.arange(256), list(b".!?"))
_UPPER = LOWER != np.arange(256)
_ASCII_LETTER = _UPPER | np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz"))
_HEAD = (np.arange(256) & 0xC0) != 0x80

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_line_words",
    "n_digits", "n_points", "n_stops", "n_upper", "n_letters", "n_short_words", "n_distinct_words", "n_top_word",
)


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(flags)][offsets])


def _own(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Values made distinct between texts, so that one sort finds the repeats within each."""
    return mix(values ^ mix(rows.astype(np.uint64) + np.uint64(1)))


def _lines(data: np.ndarray, offsets: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Of each line that holds a word: its text's row and a hash of its bytes."""
    feeds = np.flatnonzero(data == 10)
    starts = np.unique(np.r_[offsets[:-1], feeds + 1])
    starts = starts[starts < len(data)]
    rows = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.r_[starts[1:], len(data)], offsets[rows + 1])
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    hashes = run_hashes(data, starts, ends - (data[ends - 1] == 10))[filled]
    return rows[filled], hashes


def count_texts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of each text of a chunk.

    ``n_dup_lines`` are lines with a word that equal an earlier line of the text;
    ``n_repeat_words`` are words inside a window of eight words that occurs at least twice in it."""
    n = len(offsets) - 1
    words = split_words(data, offsets, lower=False)
    size = np.diff(words.rows)
    of_word = np.repeat(np.arange(n), size)
    count = lambda rows, weights=None: np.bincount(rows, weights, minlength=n).astype(np.int64)

    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts] += 1
    np.add.at(inside, words.ends, -1)
    inside = np.cumsum(inside[:-1]).astype(bool)

    line_rows, line_hashes = _lines(data, offsets, words)
    _, firsts = np.unique(_own(line_hashes, line_rows), return_index=True)

    windows, at = shingles(words, WINDOW)
    _, which, times = np.unique(_own(windows, of_word[at]), return_inverse=True, return_counts=True)
    again = at[times[which] > 1]
    cover = np.zeros(len(words.hashes) + 1, np.int64)
    cover[again] += 1
    np.subtract.at(cover, again + WINDOW, 1)
    repeated = np.cumsum(cover[:-1]) > 0

    _, first_word, times = np.unique(_own(words.hashes, of_word), return_index=True, return_counts=True)
    top = np.zeros(n, np.int64)
    np.maximum.at(top, of_word[first_word], times)
    return {
        "n_words": size,
        "word_chars": _per_text(inside & _HEAD[data], offsets),
        "n_symbols": _per_text(_SYMBOL[data], offsets),
        "n_dup_lines": count(line_rows) - count(line_rows[firsts]),
        "n_repeat_words": count(of_word[repeated]),
        "n_lines": count(line_rows),
        "n_line_words": size // np.maximum(count(line_rows), 1),
        "n_digits": _per_text(_DIGIT[data], offsets),
        "n_points": _per_text(_POINT[data], offsets),
        "n_stops": _per_text(_STOP[data], offsets),
        "n_upper": _per_text(_UPPER[data], offsets),
        "n_letters": _per_text(_ASCII_LETTER[data], offsets),
        "n_short_words": count(of_word[(words.ends - words.starts) <= 3]),
        "n_distinct_words": count(of_word[first_word]),
        "n_top_word": top,
    }


def _counts(batches):
    for part, data, offsets in text_chunks(batches):
        found = count_texts(data, offsets)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").cast(pa.int64()), *(pa.array(found[c], pa.int64()) for c in COUNTS)], ["doc_id", *COUNTS]
        )


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of each document; a NULL text has none of anything."""
    schema = ", ".join(f"{c} bigint" for c in ("doc_id", *COUNTS))
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(_counts, schema)


#: Sizes and shares a model of quality looks at, as SQL over the counts.
FEATURES = {
    "words": "ln(1 + n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "point_share": "n_points / greatest(n_words, 1)",
    "stop_share": "n_stops / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(n_letters, 1)",
    "short_word_share": "n_short_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "line_words": "ln(1 + n_line_words)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "top_word_share": "n_top_word / greatest(n_words, 1)",
}


def with_features(counts: DataFrame) -> DataFrame:
    return counts.select("*", *(F.expr(f"double({sql})").alias(name) for name, sql in FEATURES.items()))


def labelled_sample(features: DataFrame, labels: DataFrame, label: str, rows: int, split: int = 5):
    """Up to ``rows`` labelled documents outside the held-out ones, in an order fixed by a hash, as a
    pandas table of the ``FEATURES`` and ``label``; held out are ids whose CRC-32 divides by ``split``."""
    marks = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(label).cast("int").alias(label))
    marks = marks.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias(label))
    return (
        features.where(~held_out(split)).join(marks, "doc_id").select("doc_id", *FEATURES, label)
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).toPandas()
    )


def held_out(split: int, remainder: int = 0):
    """Is the document's CRC-32 (of its id as text) in the part that no model learns from?"""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % split == remainder, F.lit(False))
