"""Turns in which the documents that hold a common key are tried as partners.

Most documents match one of the first few holders of a key.  So holders are tried in turns, each
with about eight times as many as the one before, and only what is still unmatched goes on to the
next turn.  Over all turns every holder is tried once.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def last_turn(holders: Column) -> Column:
    """The last turn, counted from 0, of a key with so many holders."""
    return F.floor(F.log2(holders) / 3).cast("int")


def turn_of(doc_id: Column, holders: Column) -> Column:
    """The turn of one holder: a document is in the early turns of all its keys, or of none."""
    drawn = F.xxhash64(F.lit("turn"), doc_id)
    zeros = F.bit_count(drawn.bitwiseAND(-drawn) - 1)
    return F.greatest(last_turn(holders) - F.floor(zeros / 3).cast("int"), F.lit(0))
