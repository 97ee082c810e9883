"""Duplicates, neighbours, shards, classifiers and the pipeline against brute force or held-out labels."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revlens.llm import near_duplicates as nd
from revlens.llm.nearest_neighbours import nearest_neighbours
from revlens.llm.labelled import held_out
from revlens.llm.quality_classifier import score_quality
from revlens.llm.sharding import assign_shards, bounded_loads, ring_owners
from revlens.llm.toxicity import maximal_segments, score_toxicity


def brute_components(texts):
    """The smallest linked id by comparing all pairs of sets."""
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {i: new if c == old else c for i, c in component.items()}
    return component


@pytest.mark.parametrize("block, bucket", [(nd.BLOCK_SHINGLES, nd.BUCKET_CLASSES), (500, nd.BUCKET_CLASSES),
                                           (nd.BLOCK_SHINGLES, 6)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block, bucket):
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", block)  # small blocks split the large family
    monkeypatch.setattr(nd, "BUCKET_CLASSES", bucket)  # and its buckets
    draw = random.Random(4)
    base = [draw.randrange(10**6) for _ in range(90)]
    texts = {0: None, 1: "", 2: " \n", 3: "Two words", 4: "two WORDS", 5: "two", 6: "x " * 20_000}
    for i in range(10, 90):
        words = base.copy()
        for _ in range(draw.randrange(5)):
            words[draw.randrange(90)] = draw.randrange(10**6)
        texts[i] = " ".join(f"W{w}" for w in words)
    texts |= {i: texts[i - 50] for i in range(100, 110)}
    texts |= {i: " ".join(f"v{draw.randrange(10**6)}" for _ in range(40)) for i in range(200, 220)}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, component_id int")
    got = {r["doc_id"]: r for r in nd.near_duplicates(docs).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == brute_components(texts)
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_large_buckets_are_split(spark, monkeypatch):
    monkeypatch.setattr(nd, "BUCKET_CLASSES", 100)
    keys = spark.range(5000).selectExpr("id", "if(id < 4000, 7L, id div 2) as key")
    sizes = nd.bucket_groups(keys).groupBy("group", "bucket").count().collect()
    assert sum(r["count"] for r in sizes) == 5000 and max(r["count"] for r in sizes) < 200
    assert {r["bucket"] for r in sizes} == {7, None}


def test_links_at_the_edge_of_two_leaders_are_tied():
    sketches = np.zeros((4, 128), np.uint8)  # two leaders, then a class of each; these two are linked
    for row, changed in ((1, 89), (2, 19), (3, 70)):
        sketches[row, :changed] = 1
    ties, leaders = nd._leader_ties(np.array([1, 2, 3, 4]), sketches)
    assert len(leaders) == 2 and sorted(ties) == [(1, 2), (1, 3), (1, 4)]


def test_sketches_estimate_similarity():
    values = np.random.default_rng(1).integers(0, 2**63, 150).astype(np.uint64)
    a, b = nd.similarity_sketches([values[:120], values[30:]])
    assert abs((a == b).mean() - 90 / 150) < 0.15
    assert (nd.similarity_sketches([values[:1]]) != nd._mix(np.array([2**64 - 1], np.uint64))).all()


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 12))
    vectors[700:1000] = vectors[0]  # one very common vector
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)] + [
        (2000, None, 0), (2020, [0.0] * 12, 0), (2040, [float("nan")] * 12, 0), (2060, [None] * 12, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    found, hits = {}, 0
    for r in nearest_neighbours(table, k=10, parts=8).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert sorted(found) == list(range(0, 1500, 20))
    for i, near in found.items():
        scores = np.round(vectors @ vectors[i], 9)
        scores[i] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:10].tolist()
        hits += len(set(best) & set(near))
        assert len(near) == 10 and i not in near
    assert hits / (10 * len(found)) >= 0.9
    assert found[0] == list(range(700, 710)) and found[700] == [0, *range(701, 710)]
    assert nearest_neighbours(table.limit(0)).count() == 0


def test_a_truncated_vector_does_not_set_the_length(spark):
    first = spark.range(100).orderBy(F.xxhash64("id")).first()["id"]  # the sample begins with it
    vectors = np.random.default_rng(3).normal(size=(100, 8)).tolist()
    vectors[first] = vectors[first][:5]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    asked = {r["query_id"] for r in nearest_neighbours(table, k=3).collect()}
    assert asked == set(range(0, 100, 20)) - {first}


def test_shards_differ_by_one_document(spark):
    docs = spark.createDataFrame([(i, "é" * (i % 9)) for i in range(5000)] + [(None, None)] * 500,
                                 "doc_id long, text string")
    rows = assign_shards(docs).collect()
    counts = Counter(r["shard"] for r in rows)
    assert len(rows) == 5500 and len(counts) == 24 and max(counts.values()) - min(counts.values()) <= 1
    assert len({(r["shard"], r["slot"]) for r in rows}) == 5500
    assert all(r["slot"] < counts[r["shard"]] for r in rows)
    assert next(r["size"] for r in rows if r["doc_id"] == 8) == 24
    assert assign_shards(docs.limit(0)).count() == 0


def test_another_shard_moves_few_documents():
    counts = dict.fromkeys(range(1 << 16), 20)
    shard = []
    for shards in (24, 25):
        owner = {}
        for place, since, to, _ in sorted(bounded_loads(counts, ring_owners(shards), shards)):
            owner |= {(place, k): to for k in range(since, 20)}
        shard.append(owner)
    moved = sum(shard[0][k] != shard[1][k] for k in shard[0]) / len(shard[0])
    assert 0.04 <= moved < 0.12  # the least possible is a 25th


def test_maximal_segments_equal_brute_force():
    draw = random.Random(5)
    for _ in range(300):
        gains = [draw.choice([0, 0, 0, 1.25, 2.5, 0.75]) for _ in range(draw.randrange(1, 25))]
        scores = [g or -0.5 for g in gains]
        places = [i for i, g in enumerate(gains) if g]
        got = maximal_segments(places, [gains[i] for i in places])

        def split(low, high):
            """The best segment, then those on either side of it."""
            best = max(((sum(scores[a:b]), a - b, -a) for a in range(low, high) for b in range(a + 1, high + 1)),
                       default=(0, 0, 0))
            if best[0] <= 0:
                return []
            a, b = -best[2], -best[2] - best[1]
            return split(low, a) + [(a, b - 1, best[0])] + split(b, high)

        assert sum(s for _, _, s in got) == pytest.approx(sum(s for _, _, s in split(0, len(scores))))
        assert max((s for _, _, s in got), default=0) == max((s for _, _, s in split(0, len(scores))), default=0)


@pytest.mark.parametrize("score, label, least", [(score_quality, "quality", 0.97), (score_toxicity, "toxic", 0.93)])
def test_classifiers_on_held_out_documents(spark, data_root, score, label, least):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = score(docs, labels).cache()
    assert scored.count() == docs.count() and scored.filter("score is null or score < 0 or score > 1").count() == 0
    right = scored.filter("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int")))
    assert right.first()[0] >= least


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_classifiers_without_labels_or_text(spark, score):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "a b", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert len(score(docs, labels).collect()) == 3
    assert score(docs.limit(0), labels).count() == 0


def test_pipeline_keeps_columns_and_packs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() <= docs.count()


def test_pipeline_judges_rows_without_an_id(spark, data_root):
    """Held-out documents lose their ids; poor and toxic ones still go, and the others stay."""
    folder = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    marks = docs.join(labels, "doc_id", "left").select(
        F.when(~held_out(), F.col("doc_id")).alias("doc_id"), "text", "n_chars",
        F.col("quality").alias("score"), F.col("toxic").alias("label")).cache()

    def shares(df, column):
        """Rows without an id per value of a label."""
        return {r[0]: r[1] for r in df.filter("doc_id is null").groupBy(column).count().collect()}

    good, harmless = corpus_pipeline.keep_good(spark, marks, folder), corpus_pipeline.keep_harmless(spark, marks, folder)
    assert good.columns == harmless.columns == marks.columns
    before, after = shares(marks, "score"), shares(good, "score")
    assert after[1] >= 0.97 * before[1] and after.get(0, 0) <= 0.1 * before[0]
    before, after = shares(marks, "label"), shares(harmless, "label")
    assert after[0] >= 0.98 * before[0] and after.get(1, 0) <= 0.2 * before[1]


def test_pipeline_keeps_one_row_of_each_group(spark):
    text = " ".join(f"w{i}" for i in range(60))
    near, other = text + " end", " ".join(f"v{i}" for i in range(60))
    rows = [(None, text, 1), (None, near, 2), (7, text, 3), (7, text, 3), (7, other, 4), (8, "", 5), (8, None, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    left = corpus_pipeline.keep_distinct(spark, docs, "")
    assert left.columns == docs.columns
    kept = sorted(r["kept"] for r in left.collect())
    assert len(kept) == 4 and kept[0] in (1, 2, 3) and kept[1:] == [4, 5, 6]
    assert corpus_pipeline.keep_distinct(spark, docs.limit(0), "").count() == 0
