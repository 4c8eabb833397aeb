"""The toxicity model on tables, the tree model walked node by node, and fingerprints built one key at a time."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from nightjar.llm import order_minhash, quality_model, toxicity
from nightjar.llm.hashing import GOLDEN, ngram_hashes

WORDS = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("ana", "elo", "iru", "ota", "usi")]


def test_toxicity_on_tables(spark, documents):
    # Insults are made-up words.
    rng = random.Random(1)
    texts = [" ".join(rng.choice(WORDS) for _ in range(40)) + (" vexgrub dolthead" if i % 4 == 0 else "") for i in range(600)]
    odd = [None, "", " \n", "vexgrub " * 50_000, "x" * 200_000]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] * 2 + [(None, 1), (5000, 1), (7, None)], "doc_id long, label int")
    model = toxicity.fit_toxicity_model(documents(texts), labels, 250)
    table = documents(texts + odd).withColumn("label", F.lit("own")).withColumn("x", F.lit("own"))
    rows = toxicity.with_toxicity(table, model).orderBy("doc_id").collect()
    scores = [r["toxicity"] for r in rows]
    assert np.mean([(s >= 0.7) == (i % 4 == 0) for i, s in enumerate(scores[300:600], 300)]) > 0.98
    assert all(0 <= s <= 1 for s in scores) and scores[600] == scores[601] and {r["label"] + r["x"] for r in rows} == {"ownown"}
    nothing = toxicity.fit_toxicity_model(documents([]), labels.limit(0), 250)
    assert toxicity.with_toxicity(documents(["any"]), nothing).first()["toxicity"] == 0.5
    assert toxicity.with_toxicity(documents([]), model).count() == 0


def test_trees_walked_node_by_node():
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(500, len(quality_model.STATISTICS)))
    trees = quality_model.fit_trees(rows, (rows[:, 1] + rows[:, 2] ** 2 > 0.5).astype(int))
    for row, score in zip(rows[:100], trees.scores(rows)):
        total = trees.base
        for features, thresholds, leaves in zip(trees.features, trees.thresholds, trees.leaves):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            total += leaves[node - len(features)]
        assert math.isclose(score, 1 / (1 + math.exp(-total)))


def mixed(x):
    x = (x ^ x >> 32) * int(GOLDEN) % 2**64
    return x ^ x >> 29


def test_fingerprints_one_key_at_a_time():
    rng = random.Random(3)
    place = int(order_minhash._PLACE)
    for n in (1, 2, 5, 40, 300):
        text = " ".join(rng.choice(WORDS[:8]) for _ in range(n))
        seen, kmers = Counter(), []
        for kmer in map(int, ngram_hashes(text.split(), order_minhash.K)):
            kmers.append(mixed((kmer + seen[kmer] * int(GOLDEN)) % 2**64))
            seen[kmer] += 1
        expected = []
        for order in map(int, order_minhash._ORDERS.ravel()):
            smallest = sorted((order * kmer % 2**64 & ~place, at) for at, kmer in enumerate(kmers))[: order_minhash.TUPLE]
            value = 0
            for key, _ in sorted(smallest, key=lambda s: s[1]):
                value = mixed((value + key) % 2**64)
            expected.append(max(value >> 48, 1))
        assert order_minhash.fingerprint(text).tolist() == expected


def test_each_text_meets_the_next_across_tasks(spark, documents):
    texts = [f"text {i} " + "word " * (i % 7) for i in range(60)] + [None, ""]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = {r.doc_id: r for r in order_minhash.compare_neighbours(documents(texts)).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(rows) == list(range(len(texts)))
    for i, text in enumerate(texts):
        own, after = text or "", texts[i - 1] or ""
        half = len(own) // 2
        edited = own[: len(own) - half] + after[:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].near_next == order_minhash.likeness(order_minhash.fingerprint(own), order_minhash.fingerprint(after))
