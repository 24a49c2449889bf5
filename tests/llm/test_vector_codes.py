"""Vector codes against comparing every part with every codebook entry."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from staysort.llm import vector_codes
from staysort.llm.queries import embedding_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, positions=16, entries=64, rounds=2):
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    parts = np.floor(np.array([r[1] for r in kept], np.float64) * 256).astype(np.int64).reshape(len(kept), positions, -1)
    books = parts[:entries].transpose(1, 0, 2).copy()
    assign = lambda: np.stack([((parts[:, p, None] - books[p]) ** 2).sum(-1).argmin(1) for p in range(positions)], 1)
    for _ in range(rounds):
        chosen = assign()
        for p, k in np.ndindex(books.shape[:2]):
            if (own := chosen[:, p] == k).any():
                books[p, k] = parts[own, p].sum(0) // own.sum()
    chosen = assign()
    errors = sum(((parts[:, p] - books[p][chosen[:, p]]) ** 2).sum(-1) for p in range(positions))
    lost = defaultdict(int)
    for row, error in zip(kept, errors):
        lost[row[2]] += int(error)
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return sorted((r[0], bytes(c.tolist()).hex(), int(e), lost[r[2]], digest) for r, c, e in zip(kept, chosen, errors))


def made_up_vectors(n, size=64, copies=0):
    """Coarse values, so that many parts are equally near to several entries."""
    rng = np.random.default_rng(n)
    rows = [(int(i) * 3, (rng.integers(-4, 5, size) / 16).tolist(), int(i) % 4 or None) for i in range(n)]
    return rows + [(10_000 + i, rows[0][1], 7) for i in range(copies)]


@pytest.mark.parametrize("n,copies", [(3000, 1500), (70, 0), (3, 0)])
def test_registered_query_equals_comparing_everything(spark, tmp_path, monkeypatch, n, copies):
    monkeypatch.setattr(vector_codes, "COMPONENTS_PER_BLOCK", 64 * 700)
    rows = made_up_vectors(n, copies=copies)
    odd = [(90_001, None, 1), (90_002, [None] * 64, 1), (90_003, [float("nan")] * 64, 1), (90_004, [float("inf")] * 64, None)]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(3).selectExpr("*", "'x' as code", "'y' as error")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(map(tuple, embedding_codes(spark, str(tmp_path)).collect())) == expected(rows)


def test_close_clusters_are_joined_as_whole_balls():
    rng = np.random.default_rng(1)
    centers = rng.integers(-4000, 4000, (16, 2, 4))
    parts = centers[None, :, :][:, rng.integers(0, 16, 2000)][0] + rng.integers(-9, 10, (2000, 2, 4))
    row, points, balls = vector_codes.build_balls(parts)
    books = centers.transpose(1, 0, 2).copy()
    owned, _, single, _ = vector_codes.nearest_entries(points, balls, books)
    assert (balls["stop"] - balls["start"])[owned].sum() + len(single) == len(points)
    assert len(owned) < 200 and len(single) < len(points) / 10
    for ball in balls:
        members = points[ball["start"] : ball["stop"]]
        assert (members.sum(0) == ball["sum"]).all()
        assert np.sqrt(((members - ball["center"]) ** 2).sum(1)).max() <= ball["radius"] + 1e-6


def test_lengths_and_missing_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    coded, _ = vector_codes.compress_vectors(empty)
    assert coded.columns == ["vec_id", "label", "code", "error"] and coded.count() == 0
    with pytest.raises(ValueError, match="can't be cut"):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [1.0] * 5, 1)], SCHEMA))
    with pytest.raises(Exception, match="all vectors need 64 components"):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [1.0] * 64, 1), (2, [1.0] * 32, 1)], SCHEMA))[0].count()
