"""Subword encoding and decoding with a public SentencePiece BPE vocabulary.

An encoder merges neighbouring pieces, the best-scored merge first, until none is left.  Instead of
replaying merges over a whole text, a table keeps for each prefix the last piece of that prefix's own
encoding.  That piece is unique: of all pieces that end there (found by an automaton), it is the one
that stays apart from the last piece of the prefix ahead of it.  The ids are then read backwards.

No piece of such a vocabulary has a blank behind another character, and some characters are in no
longer piece, so no merge crosses the start of a word or such a character: the table is built word by
word, and once for a word that returns.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from cumulus.llm.text import text_chunks
from cumulus.sources.tables import read_table

BLANK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Words and pairs of pieces whose result a task keeps; longer words are encoded anew each time.
KEPT = 1 << 18
KEPT_LENGTH = 64

codecs.register_error("one_by_one", lambda e: ("�", e.start + 1))


class Vocabulary:
    """Pieces of a model file, by text and by id.

    Only what such a model may hold is supported: BPE with byte fallback, text taken as it is with a
    blank put ahead, and no symbols of the user's own."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, types = spec.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        normal = {p.piece: (p.score, i) for i, p in enumerate(spec.pieces) if p.type == types.NORMAL}
        odd = [p.piece for p in spec.pieces if p.type in (types.USER_DEFINED, types.UNUSED)]
        if (
            spec.trainer_spec.model_type != spec.trainer_spec.BPE or not spec.trainer_spec.byte_fallback or odd
            or spec.trainer_spec.treat_whitespace_as_suffix or rules.precompiled_charsmap
            or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not rules.escape_whitespaces
            or any(BLANK in p.lstrip(BLANK) for p in normal)
        ):
            raise ValueError("the model needs rules that this encoder doesn't have")
        self.scores = {piece: score for piece, (score, _) in normal.items()}
        self.ids = {piece: i for piece, (_, i) in normal.items()}
        #: Pieces that merging can reach at all.
        self.reachable = [piece for piece in self.ids if merged(piece, self.scores) == [piece]]
        #: Characters that merge at all; any other one stays a piece of its own.
        self.joining = "".join({c for piece in self.ids if len(piece) > 1 for c in piece} - {BLANK})
        self.spaced = {i for piece, i in self.ids.items() if piece.startswith(BLANK)}
        processor = SentencePieceProcessor(model_proto=model)
        self.byte_ids = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.surfaces = [b" \xe2\x81\x87 " if p.type == types.UNKNOWN else b"" for p in spec.pieces]
        for piece, i in self.ids.items():
            self.surfaces[i] = piece.replace(BLANK, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.surfaces[i] = bytes([b])

    def words(self) -> re.Pattern:
        """Finds the parts of a text, one after the other, that no merge joins."""
        return re.compile(f"{BLANK}*[{re.escape(self.joining)}]+|{BLANK}+|.", re.DOTALL)

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.surfaces.__getitem__, ids))
        if text[:1] == b" " and next(i for i in ids if self.surfaces[i]) in self.spaced:
            text = text[1:]
        return text.decode("utf-8", "one_by_one")


def merged(text: str, scores: dict[str, float]) -> list[str]:
    """The pieces left after all merges: best score first, and of equal ones the leftmost."""
    parts = list(text)
    while True:
        pairs = [(-scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores]
        if not pairs:
            return parts
        at = min(pairs)[1]
        parts[at : at + 2] = [parts[at] + parts[at + 1]]


def word_encoder(vocabulary: Vocabulary) -> Callable[[str], tuple[int, ...]]:
    """A function from a word, blanks ahead of it included, to its ids."""
    scores, ids, byte_ids = vocabulary.scores, vocabulary.ids, vocabulary.byte_ids
    automaton = ahocorasick.Automaton()
    for piece in vocabulary.reachable:
        if len(piece) > 1:
            automaton.add_word(piece, (len(piece), piece))
    automaton.make_automaton()

    @lru_cache(KEPT)
    def apart(left: str, right: str) -> bool:
        """Do two neighbouring pieces stay as they are?"""
        return merged(left + right, scores) == [left, right]

    def encode(word: str) -> tuple[int, ...]:
        last = ["", *word]  # a single character, unless a longer piece fits
        settled = 0
        for end, (size, piece) in automaton.iter(word):
            if end != settled:
                before = last[end + 1 - size]
                if not before or apart(before, piece):
                    last[end + 1] = piece
                    settled = end
        out, end = [], len(word)
        while end:
            piece = last[end]
            if piece in ids:
                out.append(ids[piece])
            else:
                out.extend(byte_ids[b] for b in reversed(piece.encode()))
            end -= len(piece)
        return tuple(reversed(out))

    short = lru_cache(KEPT)(encode)
    return lambda word: short(word) if len(word) <= KEPT_LENGTH else encode(word)


def _encoded(vocabulary):
    def encode(batches):
        of_word, words = word_encoder(vocabulary.value), vocabulary.value.words()
        for part, data, offsets in text_chunks(batches):
            rows = []
            for first, last in zip(offsets, offsets[1:]):
                text = data[first:last].tobytes().decode()
                text = BLANK + text.replace(" ", BLANK) if text else ""
                rows.append(np.fromiter(chain.from_iterable(map(of_word, words.findall(text))), np.int32))
            ends = np.r_[0, np.cumsum([len(r) for r in rows])].astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])

    return encode


def _broadcast(spark: SparkSession, model_path: str):
    """The vocabulary for all tasks: a model file has a fixed number of pieces, whatever the input."""
    with open(model_path, "rb") as model:
        return spark.sparkContext.broadcast(Vocabulary(model.read()))


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document ``doc_id, ids``: the ids that the ``sentencepiece`` library gives for the text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and repeated rows are encoded
    alike.  A NULL or empty text has no ids.  ``model_path`` is read by the driver alone.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    vocabulary = _broadcast(docs.sparkSession, model_path)
    return docs.select("doc_id", "text").mapInArrow(_encoded(vocabulary), f"doc_id {id_type}, ids array<int>")


def decode_ids(spark: SparkSession, ids: Column, model_path: str) -> Column:
    """The text of an array of ids, as the ``sentencepiece`` library gives it; NULL for a NULL array.

    The blank that encoding put ahead goes.  Bytes that make no character become U+FFFD each."""
    vocabulary = _broadcast(spark, model_path)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        lists = (rows[i].values for i in range(len(rows)))
        texts = [None if x is None else vocabulary.value.decode(x.to_numpy(zero_copy_only=False).tolist()) for x in lists]
        return pa.array(texts, pa.string())

    return decode(ids)


def document_pieces(spark: SparkSession, source: str, model_path: str | None = None) -> DataFrame:
    """All ``documents`` encoded and decoded again, as digests.  The model is by default the one in
    the folder that the environment variable ``TOKENIZER_DIR`` names."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    encoded = encode_texts(read_table(spark, source, "documents"), model_path)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode_ids(spark, F.col("ids"), model_path), 256).alias("decoded_sha256"),
    )
