"""Hard negatives against a brute-force search over made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dwellkit.llm.negatives import Columns, hard_negatives, whole_vectors
from dwellkit.llm.storage import stored

SCHEMA = "vec_id long, embedding array<double>, label int, rank string, block string"


def _brute(rows, step):
    out = set()
    for a, va, la in rows:
        if a % step:
            continue
        scores = {i: int(va @ v) for i, v, _ in rows if len(v) == len(va)}
        order = sorted((i for i in scores if i != a), key=lambda i: (-scores[i], i))
        label = {i: l for i, _, l in rows}
        for p in [i for i in order if label[i] == la][:5]:
            fits = [i for i in order if label[i] != la and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(fits[:3], 1)}
    return out


@pytest.mark.parametrize("scale", [1, 300_000, 30_000_000])
def test_matches_brute_force(spark, scale):
    rng = np.random.default_rng(5)
    # Few distinct values give many ties; every eighth vector is shorter.
    rows = [(i, rng.integers(-3, 9, 12 if i % 8 else 10) * scale, int(rng.integers(0, 3))) for i in range(400)]
    odd = [(900, None, 1), (901, [1.0] * 12, None), (902, [float("nan")] * 12, 1), (903, [1.0, None], 1), (904, [], 1), (None, [1.0] * 12, 1)]
    table = [(i, [x / 256 for x in v.tolist()], l, "r", "b") for i, v, l in rows] + [(*r, "r", "b") for r in odd]
    vectors = stored(whole_vectors(spark.createDataFrame(table + table[:50], SCHEMA)), "test_vectors")
    found = hard_negatives(vectors, vectors.where(F.col("vec_id") % 20 == 0))
    rows_found = [tuple(r) for r in found.collect()]
    assert len(rows_found) == len(set(rows_found)) and set(rows_found) == _brute(rows, 20)


def test_empty_table(spark):
    vectors = whole_vectors(spark.createDataFrame([], SCHEMA))
    assert hard_negatives(vectors, vectors).count() == 0


def test_scan_drops_rows_early():
    rng = np.random.default_rng(6)
    values = rng.integers(-50, 50, (32, 5000))
    anchor = (rng.integers(-50, 50, 32) * np.geomspace(1, 0.01, 32)).astype(np.int64)
    whole = anchor @ values
    low, high = np.percentile(whole, [90, 95])
    rows, scores = Columns(values, anchor[None]).scan(anchor, np.arange(5000), int(low), int(high))
    assert rows.tolist() == np.flatnonzero((whole >= int(low)) & (whole <= int(high))).tolist()
    assert scores.tolist() == whole[rows].tolist()
