"""Hard negatives against a search through all rows, and the curve that orders them."""

import numpy as np
import pytest

from cumulus.llm import negatives
from cumulus.llm.hilbert import hilbert_keys

SCHEMA = "vec_id bigint, label int, embedding array<float>, score string"


def found_by_trying_all(rows, every=100):
    usable = {
        i: (label, [int(np.floor(256 * float(np.float32(x)))) for x in vector])
        for i, label, vector, _ in rows
        if i is not None and label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector)
    }
    out = set()
    for anchor, (own, vector) in usable.items():
        if anchor % every:
            continue
        score = {i: sum(a * b for a, b in zip(vector, v)) for i, (_, v) in usable.items() if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in order if usable[i][0] == own][:5]:
            top = score[positive]
            fits = [i for i in order if usable[i][0] != own and 80 * top <= 100 * score[i] <= 100 * top]
            out |= {(anchor, positive, rank, i, top, score[i]) for rank, i in enumerate(fits[:5], 1)}
    return out


def vectors(count, dims, seed):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(4, dims))
    near = centres[draw.integers(0, 4, count)] + draw.normal(size=(count, dims)) * 0.4
    return [(i, int(draw.integers(0, 3)), [float(x) for x in v], "extra") for i, v in enumerate(near)]


@pytest.fixture
def small_groups(monkeypatch):
    """Many parts, blocks and shares of anchors for few rows."""
    for name, value in {"BLOCK_BITS": 4, "PART_ROWS": 150, "ANCHORS_AT_ONCE": 20, "PARTS_AT_ONCE": 2}.items():
        monkeypatch.setattr(negatives, name, value)


def test_equals_a_search_through_all_rows(spark, small_groups):
    rows = vectors(700, 6, 1)
    rows += [(1000 + i, i % 3, rows[0][2], None) for i in range(150)]  # one vector on many rows
    rows += [
        (2000, None, [1.0] * 6, None), (2001, 1, None, None), (2002, 1, [1.0, None, 0.0], None), (2003, 1, [float("nan")] * 6, None),
        (2004, 1, [float("inf")] * 6, None), (2005, 2, [1.0, 2.0], None), (2006, 0, [], None), (None, 0, [1.0] * 6, None),
    ]
    found = negatives.mine_hard_negatives(spark.createDataFrame(rows + rows[:40], SCHEMA), every=10)
    expected = found_by_trying_all(rows, every=10)
    assert len(expected) > 500
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_no_rows(spark):
    assert negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA)).collect() == []


def test_zone_maps_leave_out_far_blocks():
    import pyarrow as pa

    window = pa.array([[{"low": 50, "high": 200}]], negatives._WINDOW_TYPE)
    anchor = pa.table([[0], [1], pa.array([[10, -10]]), window, pa.array([0], pa.int32())], ["anchor_id", "label", "vector", "windows", "share"])
    zones = pa.table([[0, 0, 0], [1, 2, 3], [[0, 0], [9, -9], [20, -30]], [[4, 4], [9, -2], [30, -20]]], ["part", "block", "low", "high"])
    # scores of block 1 lie in [-40, 40], of block 2 in [110, 180], of block 3 in [400, 600]
    assert negatives._needed_blocks(zones, anchor).column("blocks").to_pylist() == [[2]]


@pytest.mark.parametrize("dims,bits", [(2, 4), (3, 3), (5, 2)])
def test_curve_visits_every_cell_one_step_at_a_time(dims, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), axis=-1).reshape(-1, dims)
    keys = [k.tobytes() for k in hilbert_keys(cells, bits)]
    assert len(set(keys)) == len(cells)
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
