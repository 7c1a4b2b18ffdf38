"""The prefix trie against a plain one that writes all turns out. All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from marketlens.llm import conversation_trie as C

SCHEMA = "conv_id long, turn int, role string, text string"


def plain_trie(rows, forks):
    """One tuple per node, from the whole rebuilt sequences."""
    said = defaultdict(list)
    for c, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        said[c].append((role or "", text or ""))
    members, ends = defaultdict(set), defaultdict(list)
    for c in sorted(said):
        of, shared = forks.get(c, (c, 0))
        turns = tuple(said.get(of, [])[:shared] + said[c][shared:])
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].add(c)
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        yield (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(n[:-1] == node for n in members if n),
               sum(n not in parents for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
               hashlib.sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest())


@pytest.mark.parametrize("seed", range(3))
def test_equals_a_plain_trie(spark, seed):
    rng = random.Random(seed)
    rows = []
    for c in range(-3, 40):
        for i in range(rng.choice([1, 1, 2, 4, 9])):
            rows.append((c, rng.choice([None, i, i]), rng.choice(["user", "assistant", None]), rng.choice(["a", "b", "", None, "é\U0001f600"])))
    rows += [(None, 0, "user", "without id"), *rows[:5], *[(100 + i, 0, "user", "same") for i in range(30)]]
    forks = {c: (rng.choice([-3, 0, 5, 777]), rng.randrange(6)) for c in range(10, 40)}
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    links = spark.createDataFrame([(c, *f) for c, f in forks.items()], "conv_id long, of long, shared int")
    got = sorted(map(tuple, C.prefix_trie(turns, links).collect()), key=str)
    assert got == sorted(plain_trie(rows, forks), key=str)


def test_chain_of_branches_and_no_forks(spark):
    # Each conversation leaves the one before it one turn later, so branches lie within branches.
    rows = [(c, i, "user", str(min(i, c)) + "x" * (i == c)) for c in range(8) for i in range(c + 2)]
    got = sorted(map(tuple, C.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert got == sorted(plain_trie(rows, {}), key=str)


def test_no_conversations(spark):
    assert C.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    assert C.prefix_trie(spark.createDataFrame([(None, 1, "user", "x")], SCHEMA)).count() == 0


def test_powers(spark):
    exponents = [0, 1, 63, 64, 100_000, 2**30 - 1]
    df = spark.createDataFrame([(e,) for e in exponents], "e int")
    from pyspark.sql import functions as F
    assert [r[0] for r in df.select(C.power(C.BASES[0], F.col("e"))).collect()] == [pow(C.BASES[0], e, C.PRIME) for e in exponents]
