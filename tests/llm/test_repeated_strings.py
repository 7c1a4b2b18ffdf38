"""Repeated strings against a plain count of all windows. All texts are made up."""

import random
from collections import Counter

import pytest

from marketlens.llm import repeated_strings
from tests.util import plan_of, without_broadcasts


def plainly(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if counts[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = [(i, gone.find(0, i) if 0 in gone[i:] else len(d)) for i in range(len(d)) if gone[i] and (not i or not gone[i - 1])]
        yield len(d), spans, bytes(c for c, g in zip(d, gone) if not g)


@pytest.mark.parametrize("length,block", [(400, repeated_strings.BLOCK), (40, 100)])
def test_cuts_are_those_of_all_windows(spark, length, block):
    rng = random.Random(3)

    def prose(n):
        return "".join(rng.choice("abcdé fgh") for _ in range(n))

    passages = [prose(n * length // 40) for n in (30, 36, 39, 40, 41, 60, 150)]
    texts = [None, "", "a", "a" * (length - 1), "b" * length, "c" * (length + 1), "ab" * length, "line of text\n" * length, prose(9 * length)]
    for _ in range(40):
        texts.append("".join(rng.choice([prose(rng.randrange(length)), rng.choice(passages), rng.choice(passages)[rng.randrange(9):]])
                             for _ in range(rng.randrange(6))))
    texts += texts[-3:]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, row int, parts string")
    got = {r.doc_id: (r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept))
           for r in repeated_strings.cut_repeated_strings(docs.repartition(3), length=length, block=block).collect()}
    assert [got[i] for i in range(len(texts))] == list(plainly(texts, length))
    assert repeated_strings.cut_repeated_strings(docs.limit(0)).count() == 0


def test_texts_are_moved_once(spark):
    docs = spark.createDataFrame([(i, "ab" * 300 + str(i)) for i in range(9)], "doc_id long, text string")
    with without_broadcasts(spark):
        plan = plan_of(repeated_strings.cut_repeated_strings(docs))
    # Only the repeated parts are brought to the texts, not the texts to them.
    assert plan.count("Exchange hashpartitioning(row") == 1
