"""Quality scores and benchmark search on made-up texts, and the whole pipeline on a small corpus."""

import os
import random

import corpus_pipeline
from marketlens.llm import decontamination, quality
from marketlens.llm.staging import read_corpus

ODD = [None, "", " \n", "x", "x" * 100_000]


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklm") for _ in range(rng.randrange(2, 9))) for _ in range(n)).capitalize() + "."


def test_quality_of_unseen_texts(spark):
    rng = random.Random(6)
    junk = lambda: "".join(w + rng.choice(["!!! ", "### ", " | "]) for w in prose(rng, 60).upper().split())
    texts = [prose(rng, 80) if i % 2 else junk() for i in range(400)]
    rows = [(i, t, "en", 0) for i, t in enumerate(texts)] + [(1000 + i, t, None, None) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, label int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(1000, None), (None, 1)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.quality_scores(docs, labels).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    unseen = [i for i in range(400) if got[i].held_out]
    assert len(unseen) > 80 and sum(got[i].predicted == i % 2 for i in unseen) >= 0.95 * len(unseen)
    assert quality.drop_low_quality(docs, labels).columns == docs.columns
    assert quality.quality_scores(docs.limit(0), labels.limit(0)).count() == 0
    assert {r.score for r in quality.quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_benchmark_passages_are_found_also_when_reworded(spark):
    rng = random.Random(9)
    items = [prose(rng, 30) for _ in range(20)]
    reworded = [" ".join(w if i % 6 else "other" for i, w in enumerate(t.split())) for t in items]
    texts = [prose(rng, 150) for _ in range(60)]
    hold = {i: i % 20 for i in range(0, 40)}
    texts = [f"{prose(rng, i * 3)} {items[i] if i < 20 else reworded[i - 20]} {t}" if i in hold else t for i, t in enumerate(texts)] + ODD
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id int, text string")
    found = decontamination.find_leaks(docs.repartition(3), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == set(hold.items())
    assert decontamination.drop_leaks(docs, benchmark).count() == len(texts) - len(hold)
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0


def test_long_benchmark_passages_are_found(spark):
    rng = random.Random(12)
    items = [prose(rng, n) for n in (65, 150, 400, 3000)]
    reworded = [" ".join(w if i % 4 else "other" for i, w in enumerate(t.split())) for t in items]
    partly = [" ".join(t.split()[: len(t.split()) // 3]) for t in items]
    texts = [f"{prose(rng, 77)} {t} {prose(rng, 200)}" for t in items + reworded + partly]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items + [prose(rng, 30) for _ in range(20)])], "item_id int, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i % 4) for i in range(8)}
    assert all(r.common == 1 for r in found if r.doc_id < 4)


def test_answers_must_be_there(spark):
    rng = random.Random(1)
    question = prose(rng, 25)
    docs = spark.createDataFrame([(1, f"{question} fortytwo"), (2, question)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, question, "FortyTwo")], "item_id int, text string, answer string")
    assert [r.doc_id for r in decontamination.find_leaks(docs, benchmark, answer_col="answer").collect()] == [1]


def test_pipeline_keeps_columns_until_tokens(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_corpus(spark, folder)
    columns, n = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).persist()
        assert docs.columns == columns and 0 < docs.count() <= n
        n = docs.count()
    assert corpus_pipeline.run(spark, folder).count() == n
