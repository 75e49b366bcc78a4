"""Near-duplicate documents: banded min-hashes with sequential Bayesian verification.

Documents are linked when their sets of word shingles have at least a given Jaccard similarity.
Banded min-hash signatures propose pairs.  A proposed pair's signatures are compared a batch of
hashes at a time; it is dropped as soon as the posterior probability that its similarity reaches
the threshold falls below a chosen miss probability.  Survivors are verified on their full sets.

Documents with equal sets are one class from the start.  Within a band's bucket, classes are first
compared with the first and the last one only.  Buckets that overlap form a family.  Classes that are
then still apart from most of their family are compared with all of it, block by block, and only links
leave a task.  So a large group of near copies costs few comparisons for each
member that has its place, and no link between different texts is lost.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cumulus.llm.components import connected_components
from cumulus.llm.id_filter import may_be_among
from cumulus.llm.text import mix, shingle_sets, split_words, text_chunks
from cumulus.session import cut_lineage
from cumulus.sources.tables import read_table

WIDTH = 5
PERCENT = 85
BANDS = 32
BAND_ROWS = 6
#: Probability at which a pair that may still reach the threshold is given up.
MISS = 1e-6
#: Hashes compared between two looks at the posterior.
BATCH = 32
#: Classes of a family in one block; two blocks are compared at once.
BLOCK = 256
#: Shingles that the sets of a block should hold, which bounds its memory.
BLOCK_SHINGLES = 1 << 18
#: Shingles compared at once between two blocks.
SLICE = 4096


def _sketches(width: int, bands: int, rows: int):
    keys = np.random.default_rng(5).integers(1, 2**63, (2, bands * rows), dtype=np.uint64)
    keys[1] |= np.uint64(1)

    def sketch(batches):
        for part, data, offsets in text_chunks(batches):
            sets = shingle_sets(split_words(data, offsets), width)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            signature = np.zeros((len(sets), bands * rows), np.uint32)
            digest = np.zeros((2, len(sets)), np.uint64)
            if len(full):
                members = np.concatenate([sets[i] for i in full])
                starts = np.r_[0, np.cumsum(sizes[full])[:-1]]
                for k in range(bands * rows):
                    least = np.minimum.reduceat((members ^ keys[0, k]) * keys[1, k], starts)
                    signature[full, k] = least >> np.uint64(32)
                digest[0, full] = np.add.reduceat(members, starts)
                digest[1, full] = np.add.reduceat(mix(members), starts)
            band = np.zeros((len(sets), bands), np.uint64)
            for k in range(rows):
                band = mix(band * np.uint64(31) + signature[:, k::rows] + np.uint64(1))
            band = mix(band + np.arange(bands, dtype=np.uint64))
            ends = np.arange(len(sets) + 1, dtype=np.int32) * bands
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").cast(pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(digest[0].view(np.int64)),
                    pa.array(digest[1].view(np.int64)),
                    pa.array([s.tobytes() for s in (signature >> np.uint32(16)).astype(np.uint16)], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(band.ravel().view(np.int64))),
                ],
                ["doc_id", "n_shingles", "digest", "digest2", "signature", "bands"],
            )

    return sketch


def least_matches(hashes: int, threshold: float, miss: float) -> int:
    """The fewest of ``hashes`` compared min-hashes that must agree for a pair to stay.

    With a uniform prior, the similarity given m matches of n is Beta(m + 1, n - m + 1), whose tail
    above t is the chance of at most m successes in n + 1 draws of probability t."""
    tail = 0.0
    for m in range(hashes + 1):
        tail += comb(hashes + 1, m) * threshold**m * (1 - threshold) ** (hashes + 1 - m)
        if tail >= miss:
            return m
    return hashes + 1


def _alike(left: np.ndarray, right: np.ndarray, threshold: float, miss: float) -> np.ndarray:
    """Which pairs of signatures (row by row) may still reach the threshold?"""
    alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    for first in range(0, left.shape[1], BATCH):
        part = slice(first, first + BATCH)
        matches[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
        compared = min(first + BATCH, left.shape[1])
        alive = alive[matches[alive] >= least_matches(compared, threshold, miss)]
    return alive


def _plausible(threshold: float, miss: float):
    """A column function on two signatures: may their similarity still reach the threshold?"""

    @F.pandas_udf("boolean")
    def plausible(a: pd.Series, b: pd.Series) -> pd.Series:
        kept = np.zeros(len(a), bool)
        if len(a):
            left, right = (np.frombuffer(b"".join(x), np.uint16).reshape(len(a), -1) for x in (a, b))
            kept[_alike(left, right, threshold, miss)] = True
        return pd.Series(kept)

    return plausible


def _common(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Size of the intersection of each set of ``left`` with each of ``right``; both are (members, sizes)."""
    shared = np.intersect1d(left[0], right[0])
    out = np.zeros((len(left[1]), len(right[1])), np.int64)
    if not len(shared):
        return out
    sides = []
    for members, sizes in (left, right):
        at = np.minimum(np.searchsorted(shared, members), len(shared) - 1)
        hit = np.flatnonzero(shared[at] == members)
        hit = hit[np.argsort(at[hit], kind="stable")]
        sides.append((np.repeat(np.arange(len(sizes)), sizes)[hit], at[hit], len(sizes)))
    for first in range(0, len(shared), SLICE):
        held = []
        for row, column, rows in sides:
            low, high = np.searchsorted(column, (first, first + SLICE))
            part = np.zeros((rows, SLICE), np.float32)
            part[row[low:high], column[low:high] - first] = 1
            held.append(part)
        out += (held[0] @ held[1].T).astype(np.int64)
    return out


def _apart(percent: int, miss: float):
    """Links between documents of two blocks that lie in different components."""

    def read(block: pa.StructArray):
        signs = np.frombuffer(b"".join(block.field("signature").to_pylist()), np.uint16).reshape(len(block), -1)
        members = block.field("members")
        sets = members.flatten().to_numpy(), members.value_lengths().to_numpy()
        return block.field("doc_id").to_numpy(), block.field("component").to_numpy(), signs, sets

    def apart(batches):
        for part in batches:
            found = [np.zeros((2, 0), np.int64)]
            for row in range(part.num_rows):
                (ids, groups, signs, sets), (other_ids, other_groups, other_signs, other_sets) = (
                    read(part.column(c)[row].values) for c in ("outside", "block")
                )
                hope = np.zeros((len(ids), len(other_ids)), bool)
                for i in range(len(ids)):
                    rest = np.flatnonzero(other_groups != groups[i])
                    hope[i, rest[_alike(np.broadcast_to(signs[i], (len(rest), signs.shape[1])), other_signs[rest], percent / 100, miss)]] = True
                if hope.any():
                    common = _common(sets, other_sets)
                    union = sets[1].astype(np.int64)[:, None] + other_sets[1] - common
                    i, j = np.nonzero(hope & (common * 100 >= union * percent))
                    found.append(np.stack([np.minimum(ids[i], other_ids[j]), np.maximum(ids[i], other_ids[j])]))
            a, b = np.unique(np.concatenate(found, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return apart


def _between_components(pairs: DataFrame, links: DataFrame, signatures: DataFrame, texts: DataFrame, width: int, percent: int, miss: float) -> DataFrame:
    """Links (a, b) within a family between different components.  Full sets are compared where the blocks
    meet, so a group of documents that are almost similar enough yields no rows."""
    families = connected_components(pairs).withColumnRenamed("component", "family")
    labels = connected_components(links)
    placed = families.join(labels, "node", "left").select(F.col("node").alias("doc_id"), "family", F.coalesce("component", "node").alias("component"))
    placed = cut_lineage(placed.join(signatures.select("doc_id", "n_shingles"), "doc_id"), "families")
    parts = placed.groupBy("family", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    mains = parts.groupBy("family").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts"), F.sum("n").alias("size"),
        F.sum("shingles").alias("shingles"),
    )
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK, F.col("shingles") / BLOCK_SHINGLES))
    mains = mains.where("parts > 1 and size > 2").select("family", "main", blocks.alias("blocks"))
    open_ = cut_lineage(placed.join(mains, "family").withColumn("number", F.pmod(F.xxhash64("doc_id"), "blocks")), "open-families")
    sets = texts.where(may_be_among(open_, F.col("doc_id"))).mapInArrow(_sets(width), "doc_id bigint, members array<bigint>")
    members = open_.join(signatures.select("doc_id", "signature"), "doc_id").join(sets, "doc_id")
    members = cut_lineage(members.select("family", "main", "number", "doc_id", "component", "signature", "members"), "family-sets")
    gather = lambda rows, name: rows.groupBy("family", "number").agg(F.collect_list(F.struct("doc_id", "component", "signature", "members")).alias(name)).drop("number")
    both = gather(members.where("component <> main"), "outside").join(gather(members, "block"), "family").select("outside", "block")
    return both.mapInArrow(_apart(percent, miss), "a bigint, b bigint")


def _sets(width: int):
    def sets(batches):
        for part, data, offsets in text_chunks(batches):
            found = shingle_sets(split_words(data, offsets), width)
            ends = np.r_[0, np.cumsum([len(s) for s in found])].astype(np.int32)
            members = np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(members))],
                ["doc_id", "members"],
            )

    return sets


def _likely(pairs: DataFrame, signatures: DataFrame, percent: int, miss: float) -> DataFrame:
    """The pairs (a, b) whose signatures leave hope."""
    of = lambda key: signatures.select(F.col("doc_id").alias(key), F.col("signature").alias(f"signature_{key}"))
    both = pairs.join(of("a"), "a").join(of("b"), "b")
    return both.where(_plausible(percent / 100, miss)("signature_a", "signature_b")).select("a", "b")


def _verified(likely: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    likely = cut_lineage(likely, "likely-pairs")
    ends = likely.select(F.col("a").alias("doc_id")).unionByName(likely.select(F.col("b").alias("doc_id")))
    sets = texts.where(may_be_among(ends, F.col("doc_id")))
    sets = cut_lineage(sets.mapInArrow(_sets(width), "doc_id bigint, members array<bigint>"), "shingle-sets")
    of = lambda key: sets.select(F.col("doc_id").alias(key), F.col("members").alias(f"members_{key}"))
    both = likely.join(of("a"), "a").join(of("b"), "b")
    common = F.size(F.array_intersect("members_a", "members_b")).cast("bigint")
    union = F.size("members_a") + F.size("members_b") - common
    return both.where(common * 100 >= union * percent).select("a", "b")


def near_duplicates(
    docs: DataFrame,
    width: int = WIDTH,
    percent: int = PERCENT,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
    miss: float = MISS,
) -> DataFrame:
    """Per document ``doc_id, n_shingles, component_id, kept``.

    ``docs`` needs ``doc_id`` (bigint, unique) and ``text``; other columns are ignored.  A document
    with fewer than ``width`` words has its whole word sequence as its only shingle.  One without
    words (or with a NULL text) has an empty set and is linked with nothing.  ``component_id`` is
    the smallest doc_id reachable over links, the document itself included; ``kept`` marks it.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    schema = "doc_id bigint, n_shingles bigint, digest bigint, digest2 bigint, signature binary, bands array<bigint>"
    sketches = cut_lineage(texts.mapInArrow(_sketches(width, bands, band_rows), schema), "sketches")
    equal = ["n_shingles", "digest", "digest2"]
    classes = sketches.where("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("class_id"))
    members = cut_lineage(
        sketches.drop("signature", "bands").join(classes, equal, "left").select("doc_id", "n_shingles", "class_id"), "classes"
    )
    # signatures and bands are most of the data, so they stay where they are: a filter tells copies apart, and
    # only the few first documents that it takes for copies are looked up
    copy = may_be_among(members.where("doc_id <> class_id"), F.col("doc_id"))
    mistaken = cut_lineage(members.where("doc_id = class_id").where(copy).select("doc_id"), "mistaken-firsts")
    full = sketches.where("n_shingles > 0").select("doc_id", "bands")
    firsts = full.where(~copy).unionByName(full.where(copy).join(mistaken, "doc_id", "left_semi"))

    of_band = Window.partitionBy("band")
    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    banded = banded.select("doc_id", F.min("doc_id").over(of_band).alias("head"), F.max("doc_id").over(of_band).alias("last"))
    banded = cut_lineage(banded.where("head < last"), "buckets")
    signatures = sketches.where(may_be_among(banded, F.col("doc_id"))).select("doc_id", "n_shingles", "signature")
    signatures = cut_lineage(signatures, "signatures")

    to_head = banded.where("doc_id > head").select(F.col("head").alias("a"), F.col("doc_id").alias("b"))
    to_last = banded.where("doc_id < last").select(F.col("doc_id").alias("a"), F.col("last").alias("b"))
    pairs = cut_lineage(to_head.unionByName(to_last).distinct(), "pairs")
    links = cut_lineage(_verified(_likely(pairs, signatures, percent, miss), texts, width, percent), "links")

    more = cut_lineage(_between_components(pairs, links, signatures, texts, width, percent, miss), "links")
    labels = connected_components(links.unionByName(more)).withColumnRenamed("node", "class_id")
    component = F.coalesce("component", "class_id", "doc_id")
    return members.join(labels, "class_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, source, "documents"))
