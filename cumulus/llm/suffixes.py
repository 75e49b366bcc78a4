"""Exact substring deduplication by a distributed merge sort of suffixes.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier in the corpus.

Sorting every suffix of a large corpus would move many times its size.  So suffixes are sorted only
where a repeat is possible, and only from chosen bytes on:

1. In each ``LENGTH``-byte window the ``GRAM``-byte string with the least hash is the window's
   anchor.  Equal windows have equal anchors in equal places, and neighbouring windows mostly share
   one.  Only anchors that occur at least twice in different texts, or twice in one, go further.
2. Each task sorts the suffixes that start at its remaining anchors and front-codes them: a suffix
   is stored as the length of the prefix it shares with the one before, and the rest.  These runs
   are exchanged by anchor.
3. A loser tree merges the runs of a bucket.  It carries the known common prefixes along, so no byte
   is compared twice, and yields the common prefix of neighbours in sorted order.  With the bytes to
   the left of the anchor, these tell exactly which windows are equal, and which came first.

Copies of whole texts are settled beforehand and never enter the sort.
"""

from __future__ import annotations

import hashlib
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cumulus.llm.text import byte_windows, mix, sliding_minimum, text_chunks
from cumulus.session import cut_lineage
from cumulus.sources.tables import read_table

LENGTH = 100
GRAM = 40
#: Suffixes a bucket should hold, which bounds the memory of a merge.
BUCKET_SUFFIXES = 100_000
#: Text a task collects before it sorts a run.
RUN_BYTES = 48 << 20
#: Groups that rows without a run are dealt to.
SPREAD = 1024

_PLACE = np.uint64((1 << 31) - 1)


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(anchor, first, last, gram) of each stretch of windows, by start, that share an anchor."""
    if len(data) < LENGTH:
        return (*(np.zeros(0, np.int64) for _ in range(3)), np.zeros(0, np.uint64))
    grams = byte_windows(data, GRAM)
    # the place in the low bits makes the leftmost of equal hashes the least
    key = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    place = (sliding_minimum(key, LENGTH - GRAM + 1) & _PLACE).astype(np.int64)
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(place)]
    inside = np.flatnonzero(np.arange(len(place)) + LENGTH <= ends)
    if not len(inside):
        return (*(np.zeros(0, np.int64) for _ in range(3)), np.zeros(0, np.uint64))
    place = place[inside]
    cut = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (np.diff(inside) > 1)])
    return place[cut], inside[cut], inside[np.r_[cut[1:], len(inside)] - 1], grams[place[cut]]


def _text_grams(batches):
    """Rows (text_key, gram, twice): the distinct anchors of each text."""
    for part, data, offsets in text_chunks(batches):
        place, _, _, gram = anchors(data, offsets)
        row = np.searchsorted(offsets, place, "right") - 1
        _, first, count = np.unique(mix(gram ^ mix(row.astype(np.uint64) + np.uint64(1))), return_index=True, return_counts=True)
        keys = part.column("text_key").to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[row[first]]), pa.array(gram[first].view(np.int64)), pa.array(count > 1)], ["text_key", "gram", "twice"]
        )


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes need no look."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def merge_runs(runs: list[list[tuple[int, bytes]]]):
    """Merge sorted front-coded runs; yields (run, place in the run, common prefix with the last one).

    Each inner node of the loser tree keeps a run and the prefix its next suffix shares with the
    last one yielded.  Of two runs the one that shares more comes first; only at equal lengths are
    bytes compared, from there on."""
    size = 1
    while size < len(runs):
        size *= 2
    ahead: list[bytes | None] = [None] * size
    at = [-1] * size

    def advance(run: int) -> int:
        at[run] += 1
        if run >= len(runs) or at[run] == len(runs[run]):
            ahead[run] = None
            return -1
        shared, rest = runs[run][at[run]]
        ahead[run] = (ahead[run][:shared] if shared else b"") + rest
        return shared

    def play(run: int, known: int, other: int, other_known: int):
        """Winner and its prefix, loser and its prefix."""
        if known != other_known:
            return (run, known, other, other_known) if known > other_known else (other, other_known, run, known)
        if known < 0:
            return run, known, other, other_known
        a, b = ahead[run], ahead[other]
        k = common_prefix(a, b, known)
        if k == len(a) or (k < len(b) and a[k] < b[k]):
            return run, known, other, k
        return other, known, run, k

    losers, lengths = [0] * size, [0] * size
    level = [(run, advance(run)) for run in range(size)]
    while len(level) > 1:
        half = len(level) // 2
        after = []
        for i in range(half):
            run, known, loser, length = play(*level[2 * i], *level[2 * i + 1])
            losers[half + i], lengths[half + i] = loser, length
            after.append((run, known))
        level = after
    run, known = level[0]
    while known >= 0:
        yield run, at[run], known
        known = advance(run)
        node = (size + run) // 2
        while node:
            run, known, losers[node], lengths[node] = play(run, known, losers[node], lengths[node])
            node //= 2


def _pack(entries: list[tuple]) -> bytes:
    """A sorted run as bytes: suffixes front-coded, then left contexts and places."""
    shared, last, rest = [], b"", []
    for suffix, *_ in entries:
        k = common_prefix(last, suffix, 0)
        shared.append(k)
        rest.append(suffix[k:])
        last = suffix
    lefts = [e[1] for e in entries]
    parts = [
        np.array([len(entries)], np.int64),
        np.array([e[2] for e in entries], np.int64),
        np.array([e[3] for e in entries], np.int32),
        np.array(shared, np.uint8),
        np.array([len(r) for r in rest], np.uint8),
        np.array([len(left) for left in lefts], np.uint8),
    ]
    raw = b"".join([*(p.tobytes() for p in parts), *rest, *lefts])
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _unpack(packed: bytes):
    """(documents, places, front-coded suffixes, left contexts) of a run."""
    raw = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    n, at, out = int(np.frombuffer(raw, np.int64, 1)[0]), 8, []
    for kind in (np.int64, np.int32, np.uint8, np.uint8, np.uint8):
        out.append(np.frombuffer(raw, kind, n, at))
        at += n * np.dtype(kind).itemsize
    docs, places, shared, rests, lefts = out

    def cut(sizes, at):
        ends = at + np.cumsum(sizes, dtype=np.int64)
        return [raw[a:b] for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)], int(ends[-1])

    rest, at = cut(rests, at)
    left, _ = cut(lefts, at)
    return docs, places, list(zip(shared.tolist(), rest, strict=True)), left


_OUT = pa.schema([("doc_id", pa.int64()), ("bucket", pa.int32()), ("first", pa.int32()), ("last", pa.int32()), ("run", pa.binary())])


def _runs(buckets: int):
    """Sorted runs of the suffixes at repeated anchors, by bucket.

    Suffixes with equal surroundings meet within a task already: the first one stands for them in
    the run, and the windows of the others are reported at once (rows without a run)."""

    def sort(batches):
        held, entries, doubles = 0, {}, []

        def flush():
            by_bucket: dict[int, list] = {}
            for (bucket, suffix, left), (doc, place) in entries.items():
                by_bucket.setdefault(bucket, []).append((suffix, left, doc, place))
            if doubles:
                doc, first, last = zip(*doubles, strict=True)
                n = len(doc)
                spread = [-1 - x % SPREAD for x in doc]  # groups of their own
                yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(spread, pa.int32()), pa.array(first, pa.int32()), pa.array(last, pa.int32()), pa.nulls(n, pa.binary())], schema=_OUT)
            for bucket, part in by_bucket.items():
                part.sort()
                yield pa.RecordBatch.from_pylist([{"bucket": bucket, "run": _pack(part)}], _OUT)
            entries.clear()
            doubles.clear()

        for part, data, offsets in text_chunks(batches):
            place, first, last, gram = anchors(data, offsets)
            row = np.searchsorted(offsets, place, "right") - 1
            grams = part.column("grams")
            wanted = mix(grams.flatten().to_numpy().view(np.uint64) ^ mix(np.repeat(np.arange(part.num_rows), grams.value_lengths().to_numpy()).astype(np.uint64)))
            keep = np.flatnonzero(np.isin(mix(gram ^ mix(row.astype(np.uint64))), wanted))
            raw, ids, starts = data.tobytes(), part.column("doc_id").to_pylist(), offsets.tolist()
            to = (gram % np.uint64(buckets)).astype(np.int64)
            for p, a, b, r, bucket in zip(*(x[keep].tolist() for x in (place, first, last, row, to)), strict=True):
                entry, here = (bucket, raw[p : b + LENGTH], raw[a:p]), (ids[r], p - starts[r])
                known = entries.get(entry)
                if known is None:
                    entries[entry] = here
                    continue
                if here < known:
                    entries[entry], here = here, known
                shift = here[1] - p
                doubles.append((here[0], a + shift, b + shift))
            held += len(data)
            if held > RUN_BYTES:
                yield from flush()
                held = 0
        yield from flush()

    return sort


def _repeats(table: pa.Table) -> pa.Table:
    """Merge the runs of a bucket; windows (first to last start) that also start earlier."""
    single = table.filter(pc.is_null(table["run"])).select(["doc_id", "first", "last"])
    runs = [_unpack(run) for run in table["run"].drop_null().to_pylist()]
    if not runs:
        return single
    base = np.r_[0, np.cumsum([len(r[0]) for r in runs])]
    merged = np.array([(base[run] + i, shared) for run, i, shared in merge_runs([r[2] for r in runs])], np.int64).reshape(-1, 2)
    order, shared = merged[:, 0], merged[:, 1]
    size = np.concatenate([[s + len(rest) for s, rest in r[2]] for r in runs])
    lefts = [left for r in runs for left in r[3]]
    docs, places = np.concatenate([r[0] for r in runs]), np.concatenate([r[1] for r in runs])

    widest = LENGTH - GRAM
    left = np.frombuffer(b"".join(x.rjust(widest, b"\0") for x in lefts), np.uint8).reshape(-1, widest).astype(np.uint64)
    left_size = np.array([len(x) for x in lefts])
    by_age = np.lexsort((places, docs))
    hashes = np.zeros(len(docs), np.uint64)
    again = np.zeros((len(docs), widest + 2), bool)
    group = np.empty(len(docs), np.int64)
    for before in range(widest + 1):
        # windows that start so many bytes before their anchor: equal to the right if the sorted
        # neighbours between them share LENGTH - before bytes, to the left if the hashes agree
        if before:
            hashes = mix(hashes + left[:, widest - before] + np.uint64(1))
        group[order] = np.cumsum(shared < LENGTH - before)
        has = by_age[(size[by_age] >= LENGTH - before) & (left_size[by_age] >= before)]
        key = mix(hashes[has] ^ mix(group[has].astype(np.uint64)))
        by_key = np.argsort(key, kind="stable")
        later = np.flatnonzero(key[by_key][1:] == key[by_key][:-1]) + 1
        again[has[by_key[later]], before] = True
    edge = np.diff(np.pad(again, ((0, 0), (1, 0))).astype(np.int8), axis=1)
    entry, low = np.nonzero(edge == 1)
    _, high = np.nonzero(edge == -1)
    found = pa.table({"doc_id": docs[entry], "first": (places[entry] - high + 1).astype(np.int32), "last": (places[entry] - low).astype(np.int32)})
    return pa.concat_tables([single, found])


def _cut(batches):
    """Remove the windows of each document and describe what is left."""
    for part, data, offsets in text_chunks(batches):
        raw, out = data.tobytes(), {"n_removed": [], "n_spans": [], "kept_sha256": [], "kept": []}
        whole = part.column("copy").to_pylist()
        for i, spans in enumerate(part.column("windows")):
            text = raw[offsets[i] : offsets[i + 1]]
            if whole[i] and len(text) >= LENGTH:
                cuts = [(0, len(text))]
            else:
                cuts = []
                for a, b in sorted((s["first"], s["last"] + LENGTH) for s in spans.as_py() or ()):
                    if cuts and a <= cuts[-1][1]:
                        cuts[-1] = (cuts[-1][0], max(b, cuts[-1][1]))
                    else:
                        cuts.append((a, b))
            edges = [0, *(x for cut in cuts for x in cut), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            out["n_removed"].append(len(text) - len(kept))
            out["n_spans"].append(len(cuts))
            out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
            out["kept"].append(kept)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(out["n_removed"], pa.int64()), pa.array(out["n_spans"], pa.int64()),
             pa.array(out["kept_sha256"], pa.string()), pa.array(out["kept"], pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``.

    ``docs`` needs ``doc_id`` (bigint, unique) and ``text``, taken as UTF-8; NULL counts as empty.
    Each byte goes that a ``LENGTH``-byte string covers which also starts earlier: in a document
    with a smaller id, or further left in the same one.  Repeats may overlap and are judged on the
    input.  Texts shorter than that stay whole.  ``kept`` holds the bytes left, which a cut may have
    taken from the middle of a character; ``n_spans`` counts the maximal runs removed."""
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    long_ = docs.where(F.octet_length("text") >= LENGTH)
    keyed = cut_lineage(long_.select("doc_id", F.xxhash64("text").alias("text_key"), F.sha2("text", 256).alias("digest")), "text-keys")
    firsts = keyed.groupBy("digest", "text_key").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("newest"))
    copies = keyed.join(firsts.where("doc_id < newest").withColumnRenamed("doc_id", "first"), ["digest", "text_key"]).where("doc_id > first")

    of_gram = Window.partitionBy("gram")
    grams = long_.select(F.xxhash64("text").alias("text_key"), "text").mapInArrow(_text_grams, "text_key bigint, gram bigint, twice boolean")
    repeated = grams.select(
        "text_key", "gram", (F.max("twice").over(of_gram) | (F.min("text_key").over(of_gram) < F.max("text_key").over(of_gram))).alias("again")
    ).where("again")
    repeated = repeated.groupBy("text_key").agg(F.collect_set("gram").alias("grams"))
    wanted = cut_lineage(repeated.join(firsts, "text_key").select("doc_id", "grams"), "repeated-anchors")
    buckets = max(1, ceil((wanted.agg(F.sum(F.size("grams"))).first()[0] or 0) / BUCKET_SUFFIXES))

    runs = docs.join(wanted, "doc_id").mapInArrow(_runs(buckets), "doc_id bigint, bucket int, first int, last int, run binary")
    windows = runs.groupBy("bucket").applyInArrow(_repeats, "doc_id bigint, first int, last int")
    windows = windows.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("windows"))
    nothing = F.lit(None).cast("array<struct<first: int, last: int>>")
    changes = windows.select("doc_id", "windows", F.lit(False).alias("copy")).unionByName(
        copies.select("doc_id", nothing.alias("windows"), F.lit(True).alias("copy"))
    )
    changes = cut_lineage(changes, "repeated-windows")
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    return docs.join(changes, "doc_id", "left").mapInArrow(_cut, schema)


def documents_without_repeated_bytes(spark: SparkSession, source: str) -> DataFrame:
    """What exact substring deduplication takes from the whole ``documents`` table."""
    return remove_repeated_bytes(read_table(spark, source, "documents")).drop("kept")
