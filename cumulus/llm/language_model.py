"""Log-likelihood of whole texts under a gated recurrent language model.

The vocabulary is open.  Word counts come from the whole training part of the corpus, distributed.
The network (``cumulus.llm.gru``) predicts the most frequent words one by one and all others by the
class of their last two bytes; within such a class a word's share is its count plus one, with one
more for all unseen words together.  So the probabilities of all words still add up to one.

Training runs in tasks: each trains a copy of the network on its part of the training
documents, and the copies are averaged, weighted by their words, for the next turn.  Over all turns
the network learns from every training document once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cumulus.llm import gru
from cumulus.llm.statistics import held_out
from cumulus.llm.text import split_words, text_chunks
from cumulus.session import cut_lineage
from cumulus.sources.tables import read_table

#: Words with a probability of their own, the end of a text included.
FREQUENT = 2048
ENDINGS = 32
#: The most words whose counts every task holds (16 bytes each); counts of the others are joined.
DICTIONARY = 1 << 18
#: Parts of the training documents, after each of which the tasks' copies are averaged.
TURNS = 2
#: Tokens scored side by side in a task, and distinct words that a counting task holds.
SCORED_TOGETHER = 2_500_000
COUNTED_TOGETHER = 1_000_000

#: Stands for the end of a text among word hashes.
END = np.uint64(0x656E64)


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, the class of each word's ending, tokens per text."""
    words = split_words(data, offsets)
    last, before = data[words.ends - 1].astype(np.uint32), data[np.maximum(words.ends - 2, words.starts)].astype(np.uint32)
    endings = ((last * np.uint32(0x9E3779B1) + before * np.uint32(0x85EBCA77)) >> np.uint32(16)) % np.uint32(ENDINGS)
    hashes = np.insert(words.hashes, words.rows[1:], END)
    return hashes, np.insert(endings.astype(np.int32), words.rows[1:], 0), np.diff(words.rows) + 1


def _count(batches):
    """Rows (word, ending, n)."""
    held: list[tuple[np.ndarray, ...]] = []

    def merged():
        words, endings, counts = (np.concatenate(x) for x in zip(*held, strict=True))
        distinct, first, which = np.unique(words, return_index=True, return_inverse=True)
        return distinct, endings[first], np.bincount(which, counts).astype(np.int64)

    def rows():
        words, endings, counts = merged()
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(endings), pa.array(counts)], ["word", "ending", "n"])

    for _, data, offsets in text_chunks(batches):
        hashes, endings, _ = _tokens(data, offsets)
        distinct, first, counts = np.unique(hashes, return_index=True, return_counts=True)
        held.append((distinct, endings[first], counts))
        if sum(len(h[0]) for h in held) > COUNTED_TOGETHER:
            held[:] = [merged()]
            if len(held[0][0]) > COUNTED_TOGETHER // 2:
                yield rows()
    if held:
        yield rows()


def _vocabulary(counts: DataFrame) -> tuple[dict[str, np.ndarray], np.ndarray, int, int]:
    """What tasks need to number and weigh words; counts by number; tokens; distinct words.

    The dictionary takes whole levels of frequency from the top, as many as fit in its size."""
    level = F.floor(F.log2("n") * 8).cast("int")
    levels = counts.groupBy("ending", level.alias("level")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).toPandas()
    from_top = levels.groupby("level")["words"].sum().sort_index(ascending=False).cumsum()
    fitting = from_top.index[from_top <= DICTIONARY]
    least = int(fitting.min()) if len(fitting) else 1 << 30
    known = counts.where((level >= least) | (F.col("word") == int(END))).toPandas()
    known["word"] = known["word"].to_numpy(np.int64).view(np.uint64)
    known = known.assign(end=known["word"] != END).sort_values(["end", "n", "word"], ascending=[True, False, True])
    if not len(known) or known["word"].iloc[0] != END:
        known = known.iloc[:0]
    word, n, ending = known["word"].to_numpy(np.uint64), known["n"].to_numpy(np.int64), known["ending"].to_numpy(np.int64)
    number = np.where(np.arange(len(word)) < FREQUENT, np.arange(len(word)), FREQUENT + ending)
    mass = np.bincount(levels["ending"], levels["n"] + levels["words"], ENDINGS).astype(float)
    mass -= np.bincount(ending[:FREQUENT], n[:FREQUENT] + 1, ENDINGS)
    by_number = np.zeros(FREQUENT + ENDINGS)
    by_number[: min(len(n), FREQUENT)] = n[:FREQUENT]
    by_number[FREQUENT:] = mass
    order = np.argsort(word)
    tables = {
        "words": word[order],
        "numbers": number[order].astype(np.int32),
        "weights": np.log10(n[order] + 1.0),
        "rare": np.log10(mass + 1),
    }
    return tables, by_number, int(levels["n"].sum()), int(levels["words"].sum())


def _numbered(tables: dict[str, np.ndarray], hashes: np.ndarray, endings: np.ndarray):
    """(number, place in the dictionary, is it there) of each token."""
    words = tables["words"]
    if not len(words):
        return np.where(hashes == END, 0, FREQUENT + endings).astype(np.int32), np.zeros(len(hashes), int), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    there = words[at] == hashes
    return np.where(there, tables["numbers"][at], FREQUENT + endings).astype(np.int32), at, there


def _train_network(docs: DataFrame, shared, by_number: np.ndarray) -> gru.Network:
    """Train in turns on disjoint parts that make up ``docs``, averaging the tasks' copies."""
    net = gru.new_network(by_number, FREQUENT)
    sizes = {k: v.size for k, v in net.items()}

    def encode(batches):
        for _, data, offsets in text_chunks(batches):
            hashes, endings, size = _tokens(data, offsets)
            numbers = _numbered(shared.value, hashes, endings)[0]
            ends = np.r_[0, np.cumsum(size)].astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(numbers))], ["tokens"])

    place = F.pmod(F.xxhash64(F.lit("training"), "doc_id"), F.lit(TURNS))
    for turn in range(TURNS):
        part = docs.where(place == turn).select("text")
        texts = cut_lineage(part.mapInArrow(encode, "tokens array<int>"), "training-tokens")
        current = docs.sparkSession.sparkContext.broadcast(net)

        def learn(batches, current=current):
            tokens = [b.column("tokens").flatten().to_numpy() for b in batches]
            tokens = np.concatenate(tokens) if tokens else np.zeros(0, np.int32)
            if len(tokens):
                flat = np.concatenate([v.ravel() for v in gru.train(current.value, tokens).values()]).astype(float)
                for first in range(0, len(flat), 1 << 16):
                    values = flat[first : first + (1 << 16)]
                    places = np.arange(first, first + len(values), dtype=np.int32)
                    weight = np.full(len(values), float(len(tokens)))
                    yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(values * weight), pa.array(weight)], ["place", "value", "weight"])

        copies = texts.mapInArrow(learn, "place int, value double, weight double")
        mean = copies.groupBy("place").agg((F.sum("value") / F.sum("weight")).alias("value")).toPandas()
        if len(mean):
            flat = np.zeros(sum(sizes.values()), np.float32)
            flat[mean["place"].to_numpy()] = mean["value"]
            cuts = np.cumsum(list(sizes.values()))[:-1]
            net = {k: v.reshape(net[k].shape) for k, v in zip(sizes, np.split(flat, cuts), strict=True)}
    return net


def score_texts(docs: DataFrame, split: int = 7, remainder: int = 2) -> DataFrame:
    """Per document ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    ``docs`` needs ``doc_id`` (unique) and ``text``.  Tokens are a text's words, A-Z as a-z, and one
    end; a NULL or empty text has only the end.  Everything is learned from documents whose id has a
    CRC-32 that doesn't leave ``remainder`` modulo ``split``.  ``score`` is the log10 probability of
    the whole text under the network, ``base_score`` that under word counts plus one; ``n_known``
    counts tokens seen in training, ``train_tokens`` all training tokens."""
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", held_out(split, remainder).alias("held_out"))
    training = docs.where("not held_out")
    counts = training.select("text").mapInArrow(_count, "word bigint, ending int, n bigint")
    counts = cut_lineage(counts.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")
    tables, by_number, total, distinct = _vocabulary(counts)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(tables)
    network = context.broadcast(_train_network(training, shared, by_number))

    def score(batches):
        tables, held = shared.value, []

        def rows():
            parts, hashes, endings, sizes = zip(*held, strict=True)
            held.clear()
            hashes, endings, sizes = np.concatenate(hashes), np.concatenate(endings), np.concatenate(sizes)
            numbers, at, there = _numbered(tables, hashes, endings)
            text = np.repeat(np.arange(len(sizes)), sizes)
            per_text = lambda values, of=text: np.bincount(of, values, len(sizes))
            weights = np.where(there, tables["weights"][at] if len(tables["words"]) else 0.0, 0.0)
            rare = numbers >= FREQUENT
            within = np.zeros(len(numbers))
            within[rare] = weights[rare] - tables["rare"][numbers[rare] - FREQUENT]
            model = gru.score_texts(network.value, numbers, np.cumsum(sizes) - sizes, sizes) / np.log(10) + per_text(within)
            ends = np.r_[0, np.cumsum(per_text(~there))].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([p.column("doc_id") for p in parts]),
                    pa.concat_arrays([p.column("held_out") for p in parts]),
                    pa.array(sizes, pa.int64()),
                    pa.array(per_text(there).astype(np.int64)),
                    pa.array(per_text(weights)),
                    pa.array(model),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[~there].view(np.int64))),
                ],
                ["doc_id", "held_out", "n_tokens", "known", "weight", "model", "others"],
            )

        for part, data, offsets in text_chunks(batches):
            held.append((part, *_tokens(data, offsets)))
            if sum(len(h[1]) for h in held) > SCORED_TOGETHER:
                yield from rows()
        if held:
            yield from rows()

    schema = "doc_id bigint, held_out boolean, n_tokens bigint, known bigint, weight double, model double, others array<bigint>"
    scored = cut_lineage(docs.mapInArrow(score, schema), "scores")
    others = scored.select(F.col("doc_id").alias("_doc_id"), F.explode("others").alias("word")).join(counts.select("word", "n"), "word")
    others = others.groupBy("_doc_id").agg(F.count("*").alias("_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("_weight"))
    extra = F.coalesce("_weight", F.lit(0.0))
    return scored.drop("others").join(others, F.col("doc_id") == F.col("_doc_id"), "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("weight") + extra - F.col("n_tokens") * float(np.log10(total + distinct + 1.0))).alias("base_score"),
        (F.col("model") + extra).alias("score"),
    )


def document_likelihoods(spark: SparkSession, source: str) -> DataFrame:
    """Language-model scores of the whole ``documents`` table."""
    return score_texts(read_table(spark, source, "documents"))
