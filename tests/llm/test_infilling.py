"""Fill-in-the-middle texts: cuts by a plain reading of the rule, and the texts restored from them."""

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulus.llm import boundaries
from cumulus.llm.infilling import fill_in_middle, restored_text

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [
    None, "", " ", "\n\t ", "word", " word ", "éa 漢字  😀 x y \v end\n\n", "a <S> b c d", "a < S> <P", "tail<M>",
    "<P", "x" * 70_000, "ab " * 50_000, "a" + " " * 140_000 + "b", "one two  three\nfour " * 7,
]


def rearranged(doc_id, text):
    words = TOKEN.findall(text)
    draws = [int(sha256(f"42:{doc_id}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return len(words), "plain", None, None, text
    one, two = sorted(d % (len(words) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(w) for w in (words[:one], words[one:two], words[two:]))
    if draws[3] % 100 < 80:
        return len(words), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(words), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_and_restored_texts(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], i) for i in range(12 * len(TEXTS))]
    docs = spark.createDataFrame(rows + rows[:9], "doc_id bigint, text string, n int")
    out = fill_in_middle(docs).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert len(out) == len(rows) + 9
    assert {r.form for r in out} == {"plain", "psm", "spm"}
    texts = {i: text or "" for i, text, _ in rows}
    for r in out:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == rearranged(r.doc_id, texts[r.doc_id])
        assert r.restored == texts[r.doc_id]


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


@pytest.mark.parametrize("density", [0.0005, 0.3, "runs", "mixed"])
def test_boundary_set_selects_and_counts(density):
    draw = np.random.default_rng(3)
    size = 200_000
    if density == "runs":
        mask = np.repeat(draw.random(size // 1000) < 0.5, 1000)
    elif density == "mixed":
        mask = draw.random(size) < np.repeat([0.001, 0.5, 0.0, 1.0], size // 4)
    else:
        mask = draw.random(size) < density
    members = np.flatnonzero(mask)
    kept = boundaries.BoundarySet(mask)
    assert (kept.select(np.arange(len(members))) == members).all()
    places = np.r_[draw.integers(0, size, 5000), 0, size, members[:50], members[:50] + 1]
    assert (kept.count_below(places) == np.searchsorted(members, places)).all()


def test_each_kind_of_container_is_used():
    span = np.zeros(boundaries.SPAN, bool)
    span[::50] = True
    assert isinstance(boundaries.container(span), boundaries.SortedArray)
    span[::3] = True
    assert isinstance(boundaries.container(span), boundaries.Bitmap)
    assert isinstance(boundaries.container(np.ones(boundaries.SPAN, bool)), boundaries.Runs)
