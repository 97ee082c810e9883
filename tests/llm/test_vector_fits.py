"""Clustering, whitening and the similarity join against plain versions of what they compute."""

import hashlib
import random

import numpy as np
import pytest

from revlens.llm import jaccard_join as jj
from revlens.llm import vector_blocks as vb
from revlens.llm.clustering import GapHeaps, cluster_vectors
from revlens.llm.whitening import exact_square_sums, leading_eigenvectors, whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, component string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA).repartition(3)


ODD = [(901, None), (902, [1.0, None, 0.0]), (903, [1.0, float("nan"), 0.0]), (904, [float("inf"), 0.0, 0.0]),
       (905, []), (906, [1.0, 2.0]), (907, [1e9, 0.0, 0.0])]


def plain_clusters(rows, k, rounds):
    """Every round compares every vector with every centroid."""
    x = np.floor(1024 * np.array([v for _, v in rows], np.float32).astype(float)).astype(np.int64)
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest())
    centroids = x[order[:k]].copy()
    for step in range(rounds + 1):
        far = np.stack([((x - c) ** 2).sum(1) for c in centroids], 1)
        own = far.argmin(1)
        if step < rounds:
            for c in np.unique(own):
                centroids[c] = x[own == c].sum(0) // (own == c).sum()
    inertia = np.bincount(own, far.min(1)).astype(int)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return sorted((i, int(c), int(d), int(inertia[c]), int(far.min(1).sum()), digest[c])
                  for (i, _), c, d in zip(rows, own, far.min(1)))


@pytest.mark.parametrize("rows", [
    [(i, np.random.default_rng(i % 90).normal(size=3).round(2).tolist()) for i in range(400)],  # with equal vectors
    [(i, [float(i % 2), 0.0, 0.0]) for i in range(20)],  # ties between equal centroids
    [(1, [0.5, 0.0, -0.5]), (2, [0.0, 0.0, 0.0])]])
def test_clusters_equal_a_full_scan_of_every_round(spark, monkeypatch, rows):
    monkeypatch.setattr(vb, "BLOCK_ROWS", 50)
    got = cluster_vectors(table(spark, rows + ODD), clusters=5, rounds=6, length=3).collect()
    assert sorted(map(tuple, got)) == plain_clusters(rows, 5, 6)


def test_repeated_rows_and_null_ids_are_clustered_and_an_empty_table_gives_none(spark):
    rows = [(1, [0.0, 1.0, 0.0]), (1, [0.0, 1.0, 0.0]), (None, [5.0, 0.0, 0.0])]
    got = cluster_vectors(table(spark, rows), clusters=2, length=3)
    assert sorted((r["vec_id"] or 0) for r in got.collect()) == [0, 1, 1]
    assert cluster_vectors(table(spark, ODD), length=3).count() == 0


def test_heaps_give_only_what_the_drift_has_reached():
    heaps = GapHeaps(2)
    heaps.push(np.arange(4), np.array([0, 0, 1, 0]), np.array([3.0, 1.0, 2.0, 7.0]))
    sizes, gaps, members, tops = heaps.packed()
    assert sizes == [3, 1] and tops == [1.0, 2.0]
    again = GapHeaps(2, sizes, gaps, members)
    due, source = again.pop_due(np.array([3.0, 1.0]))
    assert due.tolist() == [1, 0] and source.tolist() == [0, 0]


def test_whitened_columns_equal_a_dense_decomposition(spark):
    rng = np.random.default_rng(8)
    mixed = (rng.normal(size=(700, 40)) * np.linspace(1, 0.3, 40)) @ np.linalg.qr(rng.normal(size=(40, 40)))[0]
    rows = [(i, v) for i, v in enumerate(mixed.astype(np.float32).tolist())] + [(7, mixed[7].astype(np.float32).tolist())]
    got = whiten_vectors(table(spark, rows + ODD), components=4).toPandas()
    x = np.floor(1024 * np.array([v for _, v in rows], np.float32).astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    centred = (n * x - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * n and (got["n"] == n).all() and got["identity_error"].max() < 1e-9
    for c in range(1, 5):
        one = got[got["component"] == c].sort_values("vec_id", kind="stable")
        order = np.argsort([i for i, _ in rows], kind="stable")
        want = (centred @ axes[:, -c] / np.sqrt(values[-c]))[order]
        assert np.abs(np.abs(one["whitened"]) - np.abs(want)).max() < 1e-8
        assert abs(one["whitened"].to_numpy() @ want) == pytest.approx(n)
        assert one["explained"].iloc[0] == pytest.approx(values[-c] / values.sum())
        assert one["deviation"].tolist() == ((n * x - sums) ** 2).sum(1)[order].tolist()


def test_tables_without_variance_are_not_whitened(spark):
    assert whiten_vectors(table(spark, ODD[:5])).count() == 0
    assert whiten_vectors(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    flat = whiten_vectors(table(spark, [(i, [float(i), 2.0 * i, 1.0]) for i in range(9)])).toPandas()
    assert set(flat["component"]) == {1} and flat["explained"].iloc[0] == pytest.approx(1)


@pytest.mark.parametrize("spectrum", [np.linspace(1.1, 1, 90), 2.0 ** -np.arange(90), np.r_[1e6, np.linspace(2, 1, 89)],
                                      np.r_[3, 2, np.zeros(88)], np.r_[np.ones(5), np.linspace(.9, .1, 85)]])
def test_filter_finds_leading_eigenvectors(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(90, 90)))[0]
    dense = turn * spectrum @ turn.T
    values, axes = leading_eigenvectors(lambda q: dense @ q, 90, 4)
    assert np.allclose(values, spectrum[:4], atol=1e-12 * spectrum[0])
    assert np.abs(dense @ axes - axes * values).max() < 1e-11 * spectrum[0]
    assert np.abs(axes.T @ axes - np.eye(4)).max() < 1e-12


def test_square_sums_beyond_64_bits_are_null():
    x = np.array([[3, 4], [2**31, 2**31], [2**32, 0], [2**31, 2**30]], np.int64)
    assert exact_square_sums(x) == [25, None, None, 5 * 2**60]


def brute_groups(texts):
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {i: new if c == old else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in sets}


@pytest.mark.parametrize("bucket", [jj.BUCKET_CLASSES, 7])
def test_similar_documents_equal_brute_force(spark, monkeypatch, bucket):
    monkeypatch.setattr(jj, "BUCKET_CLASSES", bucket)  # small blocks split every bucket
    draw, texts = random.Random(6), {0: None, 1: "", 2: " \n", 3: "Two words", 4: "two WORDS", 5: "x " * 30_000}
    for family in range(12):  # families of every size, with more and more words changed
        base = [draw.randrange(10**6) for _ in range(draw.choice([8, 11, 12, 14, 25, 60, 200]))]
        for copy in range(14):
            words = base.copy()
            for _ in range(draw.randrange(1 + len(base) // 25 + copy % 3)):
                words[draw.choice([0, -1, draw.randrange(len(base))])] = draw.randrange(10**6)
            texts[10 + 20 * family + copy] = " ".join(f"W{w}" for w in words[:len(base) - copy % 2])
    line = " ".join(f"common{i}" for i in range(20))
    texts |= {1000 + i: f"{line} {draw.random()} {draw.random()} {draw.random()}" for i in range(60)}
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in texts.items()], "doc_id long, text string, id int, keys int")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jj.similar_documents(docs).collect()}
    assert got == brute_groups(texts)


def test_odd_document_rows(spark):
    words = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(None, words), (None, None), (3, words), (3, words), (2, f"{words} more")],
                                 "doc_id long, text string")
    got = sorted(((r[0] or 0), r[1], r[2]) for r in jj.similar_documents(docs).collect())
    assert got == [(0, 0, None), (0, 38, None), (2, 39, 2), (3, 38, 2), (3, 38, 2)]
    assert jj.similar_documents(docs.limit(0)).count() == 0


def test_linked_sets_have_a_key_in_common():
    draw, limits = np.random.default_rng(3), jj.size_limits()
    for size in [9, 10, 11, 12, 19, 30, 100, 999]:
        for _ in range(40):
            union = draw.integers(0, 2**63, size + size // 9).astype(np.uint64)
            differing = len(union) // 10
            cut = draw.integers(0, differing + 1)
            a, b = union[cut:], np.concatenate([union[:cut], union[differing:]])
            assert set(jj.meeting_keys(a, 90, limits)) & set(jj.meeting_keys(b, 90, limits)) or set(a) == set(b)


def test_tree_search_equals_a_search_of_all_points():
    draw = np.random.default_rng(5)
    points = draw.poisson(draw.choice([1, 3, 8], size=(2500, 1)) * np.ones(jj.GROUPS))
    points[::7] = points[0]
    tree = jj.CountTree(points, np.arange(len(points)), 90)
    for q in points[:60]:
        size = points.sum(1)
        want = (190 * np.minimum(points, q).sum(1) >= 90 * (size + q.sum())) & (10 * size >= 9 * q.sum()) & (
            9 * size <= 10 * q.sum())
        assert sorted(tree.rows[tree.near(q)]) == np.flatnonzero(want).tolist()
