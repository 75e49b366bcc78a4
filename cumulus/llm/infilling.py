"""Fill-in-the-middle training texts: a document's middle part moves behind its prefix and suffix.

Texts are cut between tokens, where a token is a word with the white space ahead of it, or white
space at the end.  The ends of all tokens of a few megabytes of text are kept as one compressed set,
which counts the tokens of each text and gives both cut positions by rank.  What happens to a
document depends only on the seed and its id, so a rerun or another partitioning changes nothing.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cumulus.llm.boundaries import BoundarySet
from cumulus.llm.text import SEPARATOR, text_chunks
from cumulus.sources.tables import read_table

SEED = 42
#: Of 100 documents, how many are rearranged, and of 100 of these, how many put the suffix first.
RATE = 50
SUFFIX_FIRST = 80
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKERS = "<[PSM]>"


def _token_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marks the last byte of each token."""
    gap = SEPARATOR[data]
    last = ~gap
    last[:-1] &= gap[1:]
    last[offsets[1:][np.diff(offsets) > 0] - 1] = True
    return last


def _draws(seed: int, ids: list) -> np.ndarray:
    """Four 32-bit numbers for each document."""
    drawn = [sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids]
    return np.frombuffer(b"".join(drawn), ">u4").reshape(-1, 4).astype(np.int64)


def _rearranged(seed: int, rate: int, suffix_first: int):
    def rearrange(batches):
        for part, data, offsets in text_chunks(batches):
            ends = BoundarySet(_token_ends(data, offsets))
            ahead = ends.count_below(offsets)
            n = np.diff(ahead)
            draws = _draws(seed, part.column("doc_id").to_pylist())
            marked = pc.match_substring_regex(part.column("text"), MARKERS).fill_null(False).to_numpy(zero_copy_only=False)
            plain = (n == 0) | marked | (draws[:, 2] % 100 >= rate)
            cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
            at = np.repeat(offsets[:-1, None], 2, axis=1)
            inner = (cuts > 0) & ~plain[:, None]
            at[inner] = ends.select((ahead[:-1, None] + cuts - 1)[inner]) + 1
            heads = (data & 0xC0) != 0x80
            outputs, forms, sizes = [], [], []
            for i in range(len(n)):
                first, last = offsets[i], offsets[i + 1]
                if plain[i]:
                    outputs.append(data[first:last].tobytes())
                    forms.append("plain")
                    sizes.append((None, None))
                    continue
                one, two = at[i]
                prefix, middle, suffix = (data[a:b].tobytes() for a, b in ((first, one), (one, two), (two, last)))
                spm = draws[i, 3] % 100 < suffix_first
                order = (SUFFIX, suffix, PREFIX, prefix) if spm else (PREFIX, prefix, SUFFIX, suffix)
                outputs.append(b"".join((*order, MIDDLE, middle)))
                forms.append("spm" if spm else "psm")
                sizes.append((int(np.count_nonzero(heads[first:one])), int(np.count_nonzero(heads[one:two]))))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(n, pa.int64()),
                    pa.array(forms, pa.string()),
                    pa.array([s[0] for s in sizes], pa.int64()),
                    pa.array([s[1] for s in sizes], pa.int64()),
                    pa.array(outputs, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    return rearrange


def fill_in_middle(docs: DataFrame, seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Per document ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and repeated rows are treated
    alike.  ``n`` is the number of tokens.  ``output`` is ``<P>prefix<S>suffix<M>middle`` (form
    ``psm``), ``<S>suffix<P>prefix<M>middle`` (``spm``) or the text itself (``plain``, with NULL
    sizes).  Plain are ``100 - rate`` percent of the documents, texts that are NULL (as '') or empty,
    and texts that hold one of the three markers themselves.  A NULL id draws like an empty one.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return docs.select("doc_id", "text").mapInArrow(_rearranged(seed, rate, suffix_first), schema)


def restored_text(output: Column, form: Column) -> Column:
    """The text that a rearranged one was made from."""
    part = F.split(output, MARKERS, -1)
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )


def infilling_documents(spark: SparkSession, source: str) -> DataFrame:
    """The rearranged ``documents`` as digests: of each new text, and of the text restored from it."""
    out = fill_in_middle(read_table(spark, source, "documents"))
    restored = restored_text(F.col("output"), F.col("form"))
    return out.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )
