"""Hard negatives: for an anchor and a similar row of its label, rows of other labels that come close.

Vectors are turned into whole numbers, so every score is exact.  All rows are written as Parquet in
the order of a Hilbert curve through the vector space and cut into blocks.  For each block, a zone
map keeps the least and the greatest value of every dimension.  Interval arithmetic on a zone map
bounds the score of an anchor with any row of the block, and an anchor reads only blocks that may
hold a score in one of its windows.

Anchors meet zone maps, and later rows, in groups of bounded size on both sides, whatever the number
of rows and anchors, and only the best few rows of each window leave a group.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cumulus.llm.hilbert import hilbert_keys
from cumulus.session import cut_lineage
from cumulus.sources.tables import read_table

EVERY = 100
POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least this percentage of the positive's score.
PERCENT = 80
#: Vector components are multiplied by this and rounded down.
SCALE = 256
#: Rows of a block are a power of two, so that a row's number in its part gives its block.
BLOCK_BITS = 11
PART_ROWS = 1 << 16
ANCHORS_AT_ONCE = 1 << 15
PARTS_AT_ONCE = 1 << 8
_EXACT = 2**53
_LEAST, _MOST = -(2**63), 2**63 - 1
#: Components from here on would need scores of more than 64 bits.
TOO_LARGE = 2.0**20
_WINDOWS = "windows array<struct<low:bigint,high:bigint>>"
_WINDOW_TYPE = pa.list_(pa.struct({"low": pa.int64(), "high": pa.int64()}))


def _matrix(vectors: pa.Array, dims: int | None = None) -> np.ndarray:
    """Lists of whole numbers as rows of a matrix; shorter ones end in zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(vectors.offsets.to_numpy())
    dims = int(sizes.max(initial=0)) if dims is None else dims
    out = np.zeros((len(sizes), dims), np.int64)
    out[np.arange(dims) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _widest(*vectors: pa.ChunkedArray) -> int:
    return max(int(np.diff(part.offsets.to_numpy()).max(initial=0)) for v in vectors for part in v.chunks or [pa.array([], v.type)])


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` in whole numbers; in floating point, which is faster, where that is exact."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < _EXACT:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _with_keys(batches):
    """Adds the place on the curve.  Values are laid on a signed logarithmic scale first, so no pass
    over all rows is needed to fit one."""
    for part in batches:
        values = _matrix(part.column("vector"))
        scale = np.ceil(np.log2(1.0 + np.abs(values.astype(np.float64)))).astype(np.int64)
        keys = hilbert_keys(np.where(values < 0, 63 - scale, 63 + scale).clip(0, 127), 7)
        yield part.append_column("key", pa.array([k.tobytes() for k in keys], pa.binary()))


def _zones(batches):
    """The zone map of each block; one for each part of a block where batches cut it."""
    for part in batches:
        values, blocks = _matrix(part.column("vector")), part.column("block").to_numpy()
        starts = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]][: len(blocks)])
        low, high = (f.reduceat(values, starts).tolist() if len(starts) else [] for f in (np.minimum, np.maximum))
        yield pa.RecordBatch.from_arrays(
            [part.column("part").take(pa.array(starts)), pa.array(blocks[starts]), *(pa.array(x, pa.list_(pa.int64())) for x in (low, high))],
            ["part", "block", "low", "high"],
        )


def _anchors(every: int, count: int):
    """The anchors, each with one window: a row of its label counts only if it scores as much as the
    last of the first ``count`` ones in the anchor's own block."""

    def anchors(batches):
        for part in batches:
            values = _matrix(part.column("vector"))
            ids, labels, blocks = (part.column(c).to_numpy() for c in ("vec_id", "label", "block"))
            single = np.zeros(len(ids), bool)
            single[np.unique(ids, return_index=True)[1]] = True
            places, windows = np.flatnonzero(single & (ids % every == 0)), []
            for i in places:
                near = single & (blocks == blocks[i]) & (labels == labels[i]) & (ids != ids[i])
                scores = _products(values[i : i + 1], values[near])[0]
                low = int(np.partition(scores, -count)[-count]) if len(scores) >= count else _LEAST
                windows.append([{"low": low, "high": _MOST}])
            kept = part.select(["vec_id", "label", "vector"]).take(pa.array(places))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(windows, _WINDOW_TYPE)], ["anchor_id", "label", "vector", "windows"])

    return anchors


def _first(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, in order; of equal scores the earlier ones."""
    places = np.arange(len(scores))
    if len(scores) > count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        above = np.flatnonzero(scores > least)
        places = np.r_[above, np.flatnonzero(scores == least)[: count - len(above)]]
    return places[np.argsort(-scores[places], kind="stable")]


def _needed_blocks(zones: pa.Table, anchors: pa.Table) -> pa.Table:
    """Each anchor with the blocks of each part where a score may lie in one of its windows."""
    dims = _widest(zones.column("low"), anchors.column("vector"))
    low, high, vectors = (_matrix(c, dims) for c in (zones.column("low"), zones.column("high"), anchors.column("vector")))
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    most, least = _products(up, high) + _products(down, low), _products(up, low) + _products(down, high)
    parts, blocks = (zones.column(c).to_numpy() for c in ("part", "block"))
    order = np.argsort(parts, kind="stable")
    rows, found, numbers = [], [], []
    for i, windows in enumerate(anchors.column("windows").to_pylist()):
        may = np.zeros(len(parts), bool)
        for w in windows:
            may |= (most[i] >= w["low"]) & (least[i] <= w["high"])
        hits = order[may[order]]
        for part in np.unique(parts[hits]):
            rows.append(i)
            found.append(part)
            numbers.append(np.unique(blocks[hits[parts[hits] == part]]).tolist())
    names = ["anchor_id", "label", "vector", "windows", "share"]
    types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), _WINDOW_TYPE, pa.int32()]
    out = anchors.select(names).take(pa.array(rows, pa.int64())).cast(pa.schema(list(zip(names, types))))
    return out.append_column("part", pa.array(found, pa.int64())).append_column("blocks", pa.array(numbers, pa.list_(pa.int64())))


def _best_in_windows(same_label: bool, count: int):
    def best(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids = rows.column("vec_id").to_numpy()
        rows = rows.filter(pa.array(np.r_[True, ids[1:] != ids[:-1]][: len(ids)]))
        dims = _widest(rows.column("vector"), anchors.column("vector"))
        ids, labels, blocks = (rows.column(c).to_numpy() for c in ("vec_id", "label", "block"))
        values = _matrix(rows.column("vector"), dims)
        out = []
        for first in range(0, len(anchors), 64):
            some = anchors.slice(first, 64)
            scores = _products(_matrix(some.column("vector"), dims), values)
            for own, anchor in zip(scores, some.select(["anchor_id", "label", "windows", "blocks"]).to_pylist()):
                fits = ((labels == anchor["label"]) == same_label) & (ids != anchor["anchor_id"])
                fits &= own >= min(w["low"] for w in anchor["windows"])
                fits = np.flatnonzero(fits)
                fits = fits[np.isin(blocks[fits], anchor["blocks"])]
                for number, w in enumerate(anchor["windows"]):
                    inside = fits[(own[fits] >= w["low"]) & (own[fits] <= w["high"])]
                    inside = inside[_first(own[inside], count)]
                    out.append((np.full(len(inside), anchor["anchor_id"]), np.full(len(inside), number), ids[inside], own[inside]))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 4
        return pa.table(columns, ["anchor_id", "number", "vec_id", "score"])

    return best


def _search(rows: DataFrame, zones: DataFrame, anchors: DataFrame, parts: int, shares: int, same_label: bool, count: int) -> DataFrame:
    """Per anchor and window (``anchor_id, number``) the first ``count`` rows whose score lies in the
    window and whose label is, or is not, the anchor's; ``rank`` counts from 1."""
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    page = F.floor(F.col("part") / PARTS_AT_ONCE).cast("int")
    paged_zones = zones.select("*", page.alias("page"), every(shares).alias("share"))
    paged_anchors = anchors.select("*", every(ceil(parts / PARTS_AT_ONCE)).alias("page"))
    needed = cut_lineage(
        paged_zones.groupBy("page", "share").cogroup(paged_anchors.groupBy("page", "share")).applyInArrow(
            _needed_blocks,
            f"anchor_id bigint, label bigint, vector array<bigint>, {_WINDOWS}, share int, part bigint, blocks array<bigint>",
        ),
        "needed-blocks",
    )
    read = needed.select(F.col("part"), F.col("share").alias("for_share"), F.explode("blocks").alias("block")).distinct()
    chosen = rows.join(read, ["part", "block"])
    best = chosen.groupBy("part", "for_share").cogroup(needed.groupBy("part", "share")).applyInArrow(
        _best_in_windows(same_label, count), "anchor_id bigint, number bigint, vec_id bigint, score bigint"
    )
    order = Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    every: int = EVERY,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    percent: int = PERCENT,
) -> DataFrame:
    """Per anchor, positive and negative ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.

    ``vectors`` needs ``vec_id`` (bigint, unique), ``embedding`` (an array of numbers) and ``label``
    (a whole number); other columns are ignored.  Anchors are the rows whose id ``every`` divides.  A
    score is the inner product of two vectors, each component times 256 and rounded down.  Higher scores
    come first, equal ones by the smaller id.  An anchor's positives are the first rows of its label;
    negatives of a positive are the first rows of other labels that score at most what the positive
    does, and at least ``percent`` of it.  So a positive with a score below 0 has none.

    Rows with a NULL id, label or vector take no part, nor do those with a component that is NULL, not
    finite or beyond ``TOO_LARGE``.
    Copies of a row count once, and a shorter vector ends in zeros.  No rows give an empty result.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("bigint"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < TOO_LARGE)
    usable = vectors.where("vec_id is not null and label is not null and embedding is not null").where(F.forall("embedding", finite))
    points = usable.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), scaled.alias("vector"))

    parts = max(1, ceil(vectors.count() / PART_ROWS))
    keyed = points.mapInArrow(_with_keys, "vec_id bigint, label bigint, vector array<bigint>, key binary")
    order = ["key", "vec_id", "label"]
    sorted_rows = keyed.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id()
    rows = cut_lineage(sorted_rows.select("vec_id", "label", "vector", place.alias("place")), "vectors-on-curve")
    rows = rows.select("vec_id", "label", "vector", F.shiftright("place", 33).alias("part"), F.shiftright("place", BLOCK_BITS).alias("block"))
    parts = (rows.agg(F.max("part")).first()[0] or 0) + 1
    zones = cut_lineage(rows.select("part", "block", "vector").mapInArrow(_zones, "part bigint, block bigint, low array<bigint>, high array<bigint>"), "zone-maps")

    anchors = rows.select("vec_id", "label", "vector", "block").mapInArrow(_anchors(every, positives), f"anchor_id bigint, label bigint, vector array<bigint>, {_WINDOWS}")
    anchors = cut_lineage(anchors.dropDuplicates(["anchor_id"]), "anchors")
    shares = max(1, ceil(anchors.count() / ANCHORS_AT_ONCE))
    anchors = anchors.withColumn("share", F.pmod(F.xxhash64("anchor_id"), F.lit(shares)).cast("int"))
    near = cut_lineage(_search(rows, zones, anchors, parts, shares, True, positives), "positives")

    ranked = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("positives"))
    low = lambda p: (-F.floor(-p["score"] * percent / 100)).cast("bigint").alias("low")
    windows = F.transform("positives", lambda p: F.struct(low(p), p["score"].alias("high")))
    narrowed = anchors.join(ranked, "anchor_id").withColumn("windows", windows).drop("positives")
    found = _search(rows, zones, narrowed, parts, shares, False, negatives)
    positive = near.select("anchor_id", (F.col("rank") - 1).cast("bigint").alias("number"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(positive, ["anchor_id", "number"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
