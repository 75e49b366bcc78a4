"""The filter of wanted documents, and line deduplication beside columns of any name."""

from pyspark.sql import functions as F

from cumulus.llm.id_filter import may_be_among
from cumulus.llm.lines import deduplicate_lines


def test_every_wanted_id_passes_and_hardly_any_other(spark):
    wanted = spark.range(0, 300_000, 100).withColumnRenamed("id", "doc_id")
    docs = spark.range(-5, 300_000).select(F.when(F.col("id") != -5, F.col("id")).alias("doc_id"))
    passed = {r.doc_id for r in docs.where(may_be_among(wanted, F.col("doc_id"))).collect()}
    assert {r.doc_id for r in wanted.collect()} <= passed
    assert len(passed) < 3000 + 300 and None not in passed
    assert docs.where(may_be_among(wanted.limit(0), F.col("doc_id"))).isEmpty()


def test_columns_named_like_inner_ones(spark):
    block = "\n".join(f"line {i} " + "word " * 12 for i in range(6))
    rows = [(1, f"a\n{block}", 5, "x", None), (2, f"b\n{block}\nc", 6, "y", 1), (3, None, 7, "z", 2)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, _removed int, _doc_id string, removed int")
    out = {r.doc_id: r for r in deduplicate_lines(docs).collect()}
    assert [(out[i]._removed, out[i]._doc_id, out[i].removed) for i in (1, 2, 3)] == [(5, "x", None), (6, "y", 1), (7, "z", 2)]
    assert (out[1].text, out[2].text, out[3].text) == (f"a\n{block}", "b\nc", None)
    assert (out[1].n_removed, out[2].n_removed, out[2].n_lines) == (0, 6, 8)
