"""The clause grammar, and what is learnt from labels. All texts are made up to be rude or harmless."""

import random

import pyarrow as pa
import pytest

from marketlens.llm import toxicity as T

SCHEMA = "doc_id long, text string"


def weight(text):
    return pytest.approx(T.Judge({}).weights(pa.array([text], pa.string()))[0])


def test_clauses_weigh_by_their_grammar():
    plain = T.LISTED_WEIGHT
    assert weight("What an idiot.") == plain
    assert weight("You idiot!") == plain * T.FACTOR[T.AIMED]
    assert weight("That is not an idiot.") == plain * T.FACTOR[T.DENIED]
    assert weight("Isn't an idiot") == plain * T.FACTOR[T.DENIED]
    assert weight("Not here, idiot.") == plain, "a denial ends with its part of the sentence"
    assert weight('She wrote: "idiot".') == plain * T.FACTOR[T.QUOTED] * T.FACTOR[T.AIMED]
    assert weight("The report said so. What an idiot.") == plain, "a quotation ends with its sentence"
    assert weight("We kill weeds.") == 0, "a threat needs a target"
    for threat in ("I will kill you", "you, I will kill"):
        assert weight(threat) == T.LISTED_WEIGHT * T.FACTOR[T.AIMED]
    assert weight("I would never kill you") == plain * T.FACTOR[T.AIMED] * T.FACTOR[T.DENIED]
    assert weight("L'idiot") == plain and weight("IMBÉCILE") == plain
    for harmless in ("idiotic clownfish", "", None, "...\x01\x02,,"):
        assert weight(harmless) == 0


def test_texts_are_weighed_apart():
    texts = [None, "not", "idiot", "", "you", "idiot. not", "idiot"]
    assert T.Judge({}).weights(pa.array(texts, pa.string())).tolist() == [0, 0, T.LISTED_WEIGHT, 0, 0, T.LISTED_WEIGHT, T.LISTED_WEIGHT]


def made_up(n, seed):
    """Texts of random words; one in six holds several words on either of two rude stems, which are no words of the list."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(3, 8)))
    for i in range(n):
        words, rude = [word() for _ in range(60)], int(rng.random() < 1 / 6)
        for _ in range(4 * rude):
            words[rng.randrange(60)] = rng.choice(["grumf", "zwick"]) + word()
        yield i, " ".join(words), rude


def test_stems_are_learnt_and_hold_for_other_texts(spark):
    rows = list(made_up(600, 3))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, ""), (902, "x" * 100_000)], SCHEMA).repartition(3)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 2] + [(900, None), (None, 1), (5000, 1)], "doc_id long, label int")
    got = {r.doc_id: r.score for r in T.score_toxicity(docs, labels).collect()}
    assert len(got) == 603 and all(0 <= s <= 1 for s in got.values())
    right = [(got[i] >= 0.3) == bool(y) for i, _, y in rows if not i % 2]
    assert sum(right) / len(right) > 0.97
    assert got[900] == got[901] == got[902] == min(got.values())
    stems = T.learn_stems(docs.join(labels.where("label is not null"), "doc_id").select("text", "label"))
    assert set(stems) == {"grumf", "zwick"}


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, None)], [(1, 0), (2, 0)]])
def test_few_or_no_labels(spark, labels):
    docs = spark.createDataFrame([(1, "You idiot, you worthless clown!"), (2, "Good morning."), (2, "Good morning."), (None, "idiot")], SCHEMA)
    got = T.score_toxicity(docs, spark.createDataFrame(labels, "doc_id long, label int")).collect()
    assert len(got) == 4
    scores = {r.doc_id: r.score for r in got}
    assert scores[1] > scores[None] > scores[2]
    assert T.score_toxicity(docs.limit(0), spark.createDataFrame(labels, "doc_id long, label int")).count() == 0
