"""The benchmark search against plain versions of its parts. All texts are made up."""

import random

import numpy as np
import pyarrow as pa

from marketlens.llm import decontamination
from tests.llm.test_learned_operators import prose


def plain_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        row, above = [0], row
        for j, y in enumerate(b):
            row.append(above[j] + 1 if x == y else max(above[j + 1], row[j]))
    return row[-1]


def test_reworded_items_are_those_of_a_plain_comparison(spark, monkeypatch):
    rng = random.Random(21)
    common = prose(rng, 60).lower().strip(".").split()  # words that all texts use
    text = lambda n: [rng.choice(common) if rng.random() < 0.5 else prose(rng, 1).lower().strip(".") for _ in range(n)]
    items = [text(rng.randrange(12, 60)) for _ in range(40)]
    docs = [text(70) for _ in range(60)]
    for item in items:
        for changed in (0, 0.2, 0.3, 0.4):
            docs.append(text(rng.randrange(40)) + [w if rng.random() >= changed else rng.choice(common) for w in item] + text(rng.randrange(40)))
    want = {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items) if plain_common(item, doc) >= 0.6 * len(item)}
    table = spark.createDataFrame([(d, " ".join(doc)) for d, doc in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)] * 2, "item_id int, text string")
    found = [(r.doc_id, r.item_id) for r in decontamination.find_leaks(table, benchmark).collect()]
    assert len(found) == len(set(found)), "repeated benchmark rows count once"
    assert set(found) <= want and len(found) >= 0.95 * len(want) and len(want) > 130
    assert {(60 + 4 * i, i) for i in range(40)} <= set(found), "word for word"

    monkeypatch.setattr(decontamination, "PART_CHARACTERS", 4000)
    assert len(decontamination.parts(benchmark)) > 2
    again = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table, benchmark).collect()}
    assert again <= want and len(again) >= 0.95 * len(want)
    assert decontamination.drop_leaks(table, benchmark).count() == len(docs) - len({d for d, _ in again})


def test_directions_are_those_of_the_whole_matrix(spark):
    rng = random.Random(2)
    topics = [[f"t{i}w{j}" for j in range(12)] for i in range(5)]
    texts = [" ".join(rng.choice(topics[i % 5]) for _ in range(rng.randrange(1, 90))) for i in range(60)]
    vocabulary = pa.array([w for t in topics for w in t], pa.large_string())
    weight = np.linspace(0.5, 2, len(vocabulary)).astype(np.float32)
    rows = []
    for text in texts:
        words = text.split()
        for start in range(0, len(words), decontamination.HALF_PASSAGE):
            row = np.zeros(len(vocabulary))
            for w in words[start : start + 2 * decontamination.HALF_PASSAGE]:
                row[vocabulary.index(w).as_py()] += weight[vocabulary.index(w).as_py()]
            rows.append(row)
    largest = np.linalg.svd(np.array(rows), compute_uv=False)[:4]
    table = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    got = decontamination.latent_directions(table, vocabulary, weight, 4)
    assert np.allclose(got.T @ got, np.eye(4), atol=1e-4)
    # The weakest topic doesn't stand out from the noise; the other four do.
    assert np.allclose(np.linalg.norm(np.array(rows) @ got, axis=0), largest, rtol=0.01)
