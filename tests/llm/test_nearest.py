import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import nearest as N


def by_hand(vectors, queries, k):
    ids = np.array(sorted(vectors))
    table = np.array([vectors[i] for i in ids])
    out = []
    for q in queries:
        scores = table @ np.array(vectors[q])
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        out += [(q, rank + 1, int(ids[i]), int(scores[i])) for rank, i in enumerate(best)]
    return sorted(out)


def test_embeddings_match_brute_force(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").collect()
    vectors = {r["vec_id"]: np.floor(64 * np.array(r["embedding"], float)).astype(int) for r in rows}
    got = sorted(tuple(r) for r in N.nearest_vectors(spark, sf_dir).collect())
    assert got == by_hand(vectors, [i for i in vectors if i % 20 == 0], 20)


@pytest.mark.parametrize("spread", [1, 40])
def test_many_blocks_ties_and_copies(spark, monkeypatch, spread):
    monkeypatch.setattr(N, "BLOCK", 60)
    monkeypatch.setattr(N, "LEAF", 16)
    rng = np.random.default_rng(spread)
    centres = rng.integers(-spread * 9, spread * 9, (6, 5))
    vectors = {i: (centres[i % 6] + rng.integers(-spread, spread + 1, 5)).tolist() for i in range(700)}
    vectors |= {i: vectors[3] for i in range(700, 900)}
    points = spark.createDataFrame(list(vectors.items()), "id long, vector array<long>")
    got = sorted(tuple(r) for r in N.top_k(points.union(points.limit(50)), F.col("id") % 5 == 0, 7).collect())
    assert got == by_hand(vectors, [i for i in vectors if i % 5 == 0], 7)


def test_blocks_are_copied_only_for_queries_that_search_them(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK", 50)
    copies, copied = [], N.copied

    def counted(vectors, visited):
        out = copied(vectors, visited)
        copies.append((out.count(), vectors.count(), visited.count()))
        return out

    monkeypatch.setattr(N, "copied", counted)
    rng = np.random.default_rng(5)
    for clustered in (True, False):  # ten tight clusters in directions of their own, or vectors everywhere
        vectors = {i: (rng.integers(-3, 4, 10) + (900 * np.eye(10, dtype=int)[i % 10] if clustered else rng.integers(-900, 900, 10))).tolist()
                   for i in range(2000)}
        points = spark.createDataFrame(list(vectors.items()), "id long, vector array<long>")
        got = sorted(tuple(r) for r in N.top_k(points, F.col("id") % 3 == 0, 5).collect())
        assert got == by_hand(vectors, [i for i in vectors if i % 3 == 0], 5)
    (tight, rows, visits), (spread, _, _) = copies
    parts = 667 // 50 + 1
    assert visits <= tight < 0.25 * parts * rows  # a query searches the blocks of its own cluster
    assert spread <= parts * rows


def test_odd_vectors(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5]), (1, None), (2, [nan, 1.0]), (3, [None, 1.0]), (4, [inf, 1.0]), (5, []), (6, [0.5, 0.5]),
            (6, [0.5, 0.5]), (None, [1.0, 1.0]), (20, [-1.0, 0.0]), (7, [1.0])]
    for name, some in (("odd", rows), ("empty", [])):
        spark.createDataFrame(some, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
    assert sorted(tuple(r) for r in N.nearest_vectors(spark, f"{tmp_path}/odd").collect()) == [
        (0, 1, 6, 64 * 32 + 32 * 32), (0, 2, 20, -64 * 64), (20, 1, 6, -64 * 32), (20, 2, 0, -64 * 64)]
    assert N.nearest_vectors(spark, f"{tmp_path}/empty").count() == 0
