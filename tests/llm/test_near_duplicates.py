"""Near duplicates against a comparison of all pairs. All texts are made up."""

import random
import re

import pytest

from marketlens.llm import near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plainly(texts):
    sets, component = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    return [(len(s), c) for s, c in zip(sets, component)]


@pytest.mark.parametrize("block", [400_000, 300])
def test_groups_are_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "One", "a b c d", "A b\tc d ", "a b c d e", "a b c d e", "É x", "é x", "a " * 3000]
    for n in (6, 20, 60, 200):
        for _ in range(3):
            base = [f"w{rng.randrange(900)}" for _ in range(n)]
            for _ in range(14):
                copy = list(base)
                for _ in range(rng.randrange(4)):
                    copy[rng.randrange(n)] = f"x{rng.randrange(900)}"
                texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, 1, "k") for i, t in enumerate(texts)], "doc_id long, text string, n_shingles int, cluster string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.find_near_duplicates(docs.repartition(3)).collect()}
    want = plainly(texts)
    assert [got[i] for i in range(len(texts))] == want
    if block == 300:
        return
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [i for i, (_, c) in enumerate(want) if c == i]
    assert near_duplicates.find_near_duplicates(docs.limit(0)).count() == 0
