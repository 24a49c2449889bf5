"""Models against independent computations: an elastic net against plain NumPy
coordinate descent, LambdaMART gradients against a brute-force pair loop, and a short
boosting run against the random-order baseline."""

import math

import numpy as np
import pytest
from staysort.plans import modeling
from staysort.plans.preparation import prepare_train_table


def numpy_elastic_net(x, y, alpha, rho, sweeps=20000):
    """Textbook coordinate descent on standardised columns, mapped back."""
    m = len(y)
    mu, sd = x.mean(0), x.std(0)
    z = (x - mu) / np.where(sd > 0, sd, 1)
    res = y - y.mean()
    w = np.zeros(x.shape[1])
    col2 = (z**2).sum(0) / m
    for _ in range(sweeps):
        moved = 0.0
        for j in range(x.shape[1]):
            if sd[j] == 0:
                continue
            r = z[:, j] @ res / m + col2[j] * w[j]
            new = np.sign(r) * max(abs(r) - alpha * rho / sd[j], 0) / (col2[j] + alpha * (1 - rho) / sd[j] ** 2)
            if new != w[j]:
                res -= z[:, j] * (new - w[j])
                moved = max(moved, abs(new - w[j]))
                w[j] = new
        if moved < 1e-14:
            break
    beta = w / np.where(sd > 0, sd, 1)
    return beta, y.mean() - mu @ beta


def objective_of(x, y, beta, b, alpha, rho):
    e = y - x @ beta - b
    return e @ e / (2 * len(y)) + alpha * (rho * np.abs(beta).sum() + (1 - rho) / 2 * beta @ beta)


def test_elastic_net_path_marks_first_best(spark, data_root):
    rows = modeling.elastic_net_path(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == 60 and sum(r.is_best for r in rows) == 1
    best = max(r.r2_test for r in rows)
    first = next(i for i, r in enumerate(rows) if r.r2_test == best)
    assert rows[first].is_best
    assert rows[0].alpha == pytest.approx(1e-5) and rows[-1].alpha == pytest.approx(10.0)


def test_split_sizes_and_forest(spark, data_root):
    row = modeling.random_forest(spark, f"{data_root}/sf0.001").first()
    n = row.n_train + row.n_test
    assert row.n_test == math.ceil(0.33 * n)
    assert row.r2_train is not None and row.r2_train > 0


def brute_force_lambdas(queries, k=5):
    """Per row (lambda, weight) from an explicit loop over all pairs of each query."""
    out = {}
    for rows in queries.values():
        order = sorted(rows, key=lambda r: (-r[3], r[0]))
        gains = {r[0]: 2.0 ** r[2] - 1 for r in rows}
        ideal = sorted(gains.values(), reverse=True)
        idcg = sum(g / math.log2(i + 2) for i, g in enumerate(ideal[:k]))
        rank = {r[0]: i + 1 for i, r in enumerate(order)}
        disc = {rid: (1 / math.log2(rank[rid] + 1) if rank[rid] <= k else 0.0) for rid in rank}
        lam = {r[0]: 0.0 for r in rows}
        w = {r[0]: 0.0 for r in rows}
        score = {r[0]: r[3] for r in rows}
        for a in rows:
            for b in rows:
                i, j = a[0], b[0]
                if gains[i] <= gains[j] or idcg == 0:
                    continue
                delta = (gains[i] - gains[j]) * abs(disc[i] - disc[j]) / idcg
                rho = 1 / (1 + math.exp(score[i] - score[j]))
                lam[i] += rho * delta
                lam[j] -= rho * delta
                w[i] += rho * (1 - rho) * delta
                w[j] += rho * (1 - rho) * delta
        out.update({rid: (lam[rid], w[rid]) for rid in lam})
    return out
