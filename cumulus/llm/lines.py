"""Line deduplication by pairwise alignment.

Runs of lines that several documents hold lead to pairs of overlapping documents.  The two are
aligned by patience diff, which anchors on lines that are unique in both, and the common blocks go
from the later document.  Each document is first paired with the first holder of each of its runs.
Where that leaves lines of a run, as the first holder has them in another order or more than once,
the other earlier holders follow in turns.  So a line stays only if no earlier document aligns with
it, and the first holder of a line keeps it.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from cumulus.llm.id_filter import may_be_among
from cumulus.llm.holders import last_turn, turn_of
from cumulus.llm.text import mix, run_hashes, split_words, text_chunks
from cumulus.session import cut_lineage
from cumulus.sources.tables import read_table

#: Words a common block needs to be deleted, and a run of lines to lead to a pair.
LEAST_WORDS = 5


def line_runs(lines: np.ndarray, counts: np.ndarray, rows: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first line, last line, hash) of the shortest runs with ``least`` words from each line on and
    up to each line; text i has the lines ``rows[i]:rows[i + 1]``.

    Every line of a block with that many words is in such a run that lies within the block."""
    total, line = np.r_[0, np.cumsum(counts)], np.arange(len(lines))
    text = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    onward = np.searchsorted(total, total[:-1] + least) - 1
    upto = np.searchsorted(total, total[1:] - least, "right") - 1
    on, up = onward < rows[text + 1], upto >= rows[text]
    first, last = np.unique(np.stack([np.r_[line[on], upto[up]], np.r_[onward[on], line[up]]]), axis=1)
    hashes, going = np.zeros(len(first), np.uint64), np.arange(len(first))
    at = first.copy()
    while len(going):
        hashes[going] = mix(hashes[going] * np.uint64(31) + lines[at[going]])
        at[going] += 1
        going = going[at[going] <= last[going]]
    return first, last, hashes


def _lines(least: int):
    """Per document a hash and the number of words of each of its lines, split at line feeds, and
    its runs of lines with at least so many words."""

    def lines(batches):
        for part, data, offsets in text_chunks(batches):
            words = split_words(data, offsets)
            feeds = np.flatnonzero(data == 10)
            starts = np.sort(np.r_[offsets[:-1], feeds + 1])
            ends = np.sort(np.r_[feeds, offsets[1:]])
            counts = np.searchsorted(words.starts, ends) - np.searchsorted(words.starts, starts)
            rows = np.r_[0, np.cumsum(np.diff(np.searchsorted(feeds, offsets)) + 1)].astype(np.int32)
            hashes = run_hashes(data, starts, ends)
            first, last, runs = line_runs(hashes, counts, rows, least)
            cuts = np.searchsorted(first, rows).astype(np.int32)
            before = np.repeat(rows[:-1], np.diff(cuts))
            per_text = lambda cuts, values: pa.ListArray.from_arrays(pa.array(cuts), pa.array(values))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").cast(pa.int64()),
                    per_text(rows, hashes.view(np.int64)),
                    per_text(rows, counts.astype(np.int32)),
                    per_text(cuts, runs.view(np.int64)),
                    per_text(cuts, (first - before).astype(np.int32)),
                    per_text(cuts, (last - before).astype(np.int32)),
                ],
                ["doc_id", "lines", "words", "run", "first_line", "last_line"],
            )

    return lines


def patience_pairs(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Aligned positions of equal lines, ascending in both lists.

    Equal heads and tails are taken as they are.  Between them, the longest ascending chain of
    lines unique on both sides splits the rest into smaller parts, until a part has no such line."""
    out, parts = [], [(0, len(a), 0, len(b))]
    while parts:
        i, k, j, m = parts.pop()
        while i < k and j < m and a[i] == b[j]:
            out.append((i, j))
            i, j = i + 1, j + 1
        while i < k and j < m and a[k - 1] == b[m - 1]:
            k, m = k - 1, m - 1
            out.append((k, m))
        if i == k or j == m:
            continue
        once: dict[int, int] = {}
        for y in range(j, m):
            once[b[y]] = -1 if b[y] in once else y
        places: dict[int, int] = {}
        for x in range(i, k):
            places[a[x]] = -1 if a[x] in places else x
        unique = [(x, once[line]) for line, x in places.items() if x >= 0 and once.get(line, -1) >= 0]
        tops, piles, before = [], [], {}
        for x, y in unique:
            at = bisect_left(tops, y)
            before[x, y] = piles[at - 1] if at else None
            tops[at : at + 1], piles[at : at + 1] = [y], [(x, y)]
        chain, node = [], piles[-1] if piles else None
        while node:
            chain.append(node)
            node = before[node]
        for x, y in chain:
            parts.append((x, k, y, m))
            k, m = x, y
        if chain:
            parts.append((i, k, j, m))
    return sorted(out)


def _aligned(batches, least: int = LEAST_WORDS):
    """Lines of ``later`` that stand in large enough blocks also found in ``earlier``."""
    for part in batches:
        ids, removed = part.column("doc_id").to_pylist(), []
        for early, late, words in zip(*(part.column(c) for c in ("early_lines", "lines", "words")), strict=True):
            gone, block, last, size = [], [], None, 0
            words = words.as_py()
            for x, y in [*patience_pairs(early.as_py(), late.as_py()), (-1, -1)]:
                if last != (x - 1, y - 1):
                    gone += block if size >= least else []
                    block, size = [], 0
                block.append(y)
                size += words[y]
                last = (x, y)
            removed.append(gone)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(removed, pa.list_(pa.int32()))], ["doc_id", "removed"])


@F.pandas_udf(StringType())
def _without(texts: pd.Series, removed: pd.Series) -> pd.Series:
    def cut(text, gone):
        if text is None or gone is None or not len(gone):
            return text
        gone = set(gone)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([cut(t, g) for t, g in zip(texts, removed, strict=True)], dtype=object)


def deduplicate_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated blocks of lines cut from ``text``, and ``n_lines``, ``n_removed``.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns stay.  A block is a run of lines
    that follow each other in both documents and hold at least ``least_words`` words together; it
    stays in the document with the smaller id.  A line repeated within one document is left alone.
    A NULL text stays NULL and counts one line, like an empty one."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    schema = "doc_id bigint, lines array<bigint>, words array<int>, run array<bigint>, first_line array<int>, last_line array<int>"
    sequences = cut_lineage(texts.mapInArrow(_lines(least_words), schema), "lines")
    held = sequences.select("doc_id", F.inline(F.arrays_zip("run", "first_line", "last_line")))
    runs = held.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("holders"))
    shared = cut_lineage(held.join(runs.where("first < last").drop("last"), "run"), "shared-runs")

    def aligned(pairs):
        early = sequences.select(F.col("doc_id").alias("early"), F.col("lines").alias("early_lines"))
        both = pairs.distinct().join(early, "early").join(sequences, "doc_id").select("doc_id", "early_lines", "lines", "words")
        found = both.mapInArrow(lambda batches: _aligned(batches, least_words), "doc_id bigint, removed array<int>")
        return found.select("doc_id", F.explode("removed").alias("line"))

    def gathered(lines):
        return cut_lineage(lines.groupBy("doc_id").agg(F.collect_set("line").alias("_removed")), "removed-lines")

    left = shared.where("doc_id > first")
    cuts, turn = gathered(aligned(left.select("doc_id", F.col("first").alias("early")))), 0
    while True:
        stays = F.size(F.array_except(F.sequence("first_line", "last_line"), F.coalesce("_removed", F.array().cast("array<int>")))) > 0
        left = left.where(last_turn(F.col("holders")) >= turn).join(cuts, "doc_id", "left").where(stays).drop("_removed")
        left = cut_lineage(left, "left-runs")
        if left.isEmpty():
            break
        others = shared.where((F.col("doc_id") > F.col("first")) & (turn_of(F.col("doc_id"), F.col("holders")) == turn))
        pairs = left.select("doc_id", "run").distinct().join(others.select("run", F.col("doc_id").alias("early")), "run").where("early < doc_id")
        more = aligned(pairs.select("doc_id", "early"))
        cuts, turn = gathered(cuts.select("doc_id", F.explode("_removed").alias("line")).unionByName(more)), turn + 1
    # Only texts that may lose lines meet the cuts; the others never leave their task.
    whole = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("bigint").alias("doc_id"))
    losing = may_be_among(cuts, F.col("doc_id"))
    untouched = whole.where(~losing).withColumn("removed", F.lit(None).cast("array<int>"))
    joined = whole.where(losing).join(cuts.withColumnRenamed("_removed", "removed"), "doc_id", "left").unionByName(untouched)
    text = F.col("doc").getField("text")
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_removed")]
    return joined.select(
        *[F.col("doc").getField(c).alias(c) for c in others],
        _without(text, "removed").alias("text"),
        F.size(F.split(F.coalesce(text, F.lit("")), "\n", -1)).alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
    )


def documents_without_repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """The ``documents`` table without line blocks that an earlier document holds."""
    return deduplicate_lines(read_table(spark, source, "documents"))
