"""Benchmark decontamination by greedy string tiling.

A benchmark passage may stand in a document as it is, in pieces or with its sentences reordered.
Runs of five equal words propose pairs of document and passage.  For each pair, the longest common
runs are marked one after another so that none overlap, found by running Karp-Rabin: hashes of word
runs whose length shrinks from pass to pass.  The share of the passage under such tiles decides.
"""

from __future__ import annotations

from math import ceil
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cumulus.llm.text import shingles, split_words, text_chunks
from cumulus.sources.tables import read_table

#: Words in the shortest tile.
LEAST_TILE = 5
#: Share of a passage's words that tiles must cover.
COVERAGE = 0.6
#: Length that the search for tiles starts with.
FIRST_LENGTH = 20
#: Text of benchmark passages sent to the tasks at once; a larger benchmark goes in several blocks.
BLOCK_BYTES = 16 << 20

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _runs(words: list[int], free: list[bool], length: int) -> dict[int, list[int]]:
    """Rolling hashes of the runs of ``length`` unmarked words, with their starts."""
    out: dict[int, list[int]] = {}
    drop, value, size = pow(_BASE, length, 1 << 64), 0, 0
    for i, word in enumerate(words):
        if not free[i]:
            value = size = 0
            continue
        value = (value * _BASE + word) & _MASK
        size += 1
        if size > length:
            value = (value - words[i - length] * drop) & _MASK
        if size >= length:
            out.setdefault(value, []).append(i - length + 1)
    return out


def greedy_tiles(passage: list[int], text: list[int], least: int = LEAST_TILE) -> list[tuple[int, int, int]]:
    """Tiles (start in passage, start in text, length), none overlapping, longest first."""
    free_p, free_t = [True] * len(passage), [True] * len(text)
    tiles, length = [], max(least, min(FIRST_LENGTH, len(passage)))
    while True:
        inside, found, longest = _runs(passage, free_p, length), [], 0
        for value, places in _runs(text, free_t, length).items():
            for p in inside.get(value, ()):
                for t in places:
                    if p and t and free_p[p - 1] and free_t[t - 1] and passage[p - 1] == text[t - 1]:
                        continue
                    k = 0
                    while p + k < len(passage) and t + k < len(text) and free_p[p + k] and free_t[t + k] and passage[p + k] == text[t + k]:
                        k += 1
                    if k >= length:
                        found.append((-k, p, t))
                        longest = max(longest, k)
        if longest > 2 * length:
            length = longest
            continue
        again = False
        for k, p, t in sorted(found):
            if all(free_p[p : p - k]) and all(free_t[t : t - k]):
                tiles.append((p, t, -k))
                free_p[p : p - k] = free_t[t : t - k] = [False] * -k
            else:
                again = True
        if again:
            continue
        if length <= least:
            return tiles
        length = max(least, length // 2)


def _indexed(texts: pd.Series, least: int) -> SimpleNamespace:
    """The passages of one block as ``words``, and where each of their runs of ``least`` words stands."""
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    passages, seeds, owners = [], [np.zeros(0, np.uint64)], [np.zeros((2, 0), np.int64)]
    for _, data, offsets in text_chunks([batch]):
        words = split_words(data, offsets)
        hashes, at = shingles(words, least)
        row = np.searchsorted(words.rows, at, "right") - 1
        seeds.append(hashes)
        owners.append(np.stack([row + len(passages), at - words.rows[row]]))
        passages += [words.hashes[a:b].tolist() for a, b in zip(words.rows[:-1], words.rows[1:], strict=True)]
    seeds = np.concatenate(seeds)
    order = np.argsort(seeds, kind="stable")
    distinct, first, count = np.unique(seeds[order], return_index=True, return_counts=True)
    owners = np.concatenate(owners, axis=1)[:, order]
    return SimpleNamespace(words=passages, owners=owners, seeds=distinct, first=first, count=count)


def _find(model, ids: list, least: int, coverage: float):
    def find(batches):
        passages = model.value
        for part, data, offsets in text_chunks(batches):
            words = split_words(data, offsets)
            hashes, at = shingles(words, least)
            out = []
            if len(passages.seeds) and len(hashes):
                seed = np.minimum(np.searchsorted(passages.seeds, hashes), len(passages.seeds) - 1)
                hit = np.flatnonzero(passages.seeds[seed] == hashes)
                seed, at = seed[hit], at[hit]
                times = passages.count[seed]
                place = np.repeat(passages.first[seed] - np.cumsum(times) + times, times) + np.arange(times.sum())
                item, inside = passages.owners[:, place]
                at = np.repeat(at, times)
                row = np.searchsorted(words.rows, at, "right") - 1
                order = np.lexsort((at, item, row))
                row, item, inside, at = row[order], item[order], inside[order], at[order]
                cuts = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (item[1:] != item[:-1]), True]) if len(row) else [0]
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    passage = passages.words[item[a]]
                    covered = np.unique(np.add.outer(inside[a:b], np.arange(least)))
                    if len(covered) < coverage * len(passage):
                        continue
                    near = np.unique(np.add.outer(at[a:b], np.arange(least)))
                    # words of the document that no seed covers can't be in a tile: one gap stands for them
                    gap = np.flatnonzero(np.diff(near) > 1) + 1
                    text = np.insert(words.hashes[near].astype(object), gap, -1).tolist()
                    where = np.insert(near - words.rows[row[a]], gap, -1)
                    tiles = greedy_tiles(passage, text, least)
                    share = sum(k for _, _, k in tiles) / len(passage)
                    if share >= coverage:
                        tiles = [{"in_item": p, "in_text": int(where[t]), "words": k} for p, t, k in sorted(tiles)]
                        out.append((row[a], ids[item[a]], share, tiles))
            doc_ids = part.column("doc_id").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([doc_ids[r] for r, *_ in out], pa.int64()),
                    pa.array([i for _, i, *_ in out], pa.int64()),
                    pa.array([s for _, _, s, _ in out], pa.float64()),
                    pa.array([t for *_, t in out], pa.list_(pa.struct([(c, pa.int32()) for c in ("in_item", "in_text", "words")]))),
                ],
                ["doc_id", "item_id", "coverage", "tiles"],
            )

    return find


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, least: int = LEAST_TILE, coverage: float = COVERAGE) -> DataFrame:
    """One row ``doc_id, item_id, coverage, tiles`` for each document that holds a benchmark passage.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; case of A-Z is
    ignored.  ``tiles`` gives each tile's first word in passage and document and its length.  NULL
    and empty texts hold nothing.  A passage of fewer than ``least`` words is never found.  A passage
    that stands under several item ids is reported under each.

    Documents are scanned once per block of the benchmark and never shuffled; a block of passages,
    bounded by ``BLOCK_BYTES``, is broadcast."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    benchmark = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, ceil(size / BLOCK_BYTES))
    found = None
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        ids = [None if pd.isna(i) else int(i) for i in rows["item_id"]]
        model = spark.sparkContext.broadcast(_indexed(rows["text"], least))
        schema = "doc_id bigint, item_id bigint, coverage double, tiles array<struct<in_item: int, in_text: int, words: int>>"
        part = docs.mapInArrow(_find(model, ids, least, coverage), schema)
        found = part if found is None else found.unionByName(part)
    return found


def contaminated_documents(spark: SparkSession, source: str) -> DataFrame:
    """Documents of the ``documents`` table that hold passages of ``benchmark``."""
    return find_benchmark_passages(read_table(spark, source, "documents"), read_table(spark, source, "benchmark"))
