"""Token alignment against a plain version that compares every two tokens. All texts are made up."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlens.llm import token_alignment as T

PARTS = ["Été", " ", "  ", "\n", "\t", "it's", "don'T", "12", "123456", "½", "\U0001f600", "中文字", "a", "strawberry", "unbelievable", "!!",
         "<|endoftext|>", "<s>", "</s>", "<unk>", "\x00", "́", "ﬁ", "_", "the", " of", "　", "\xa0", "İ"]


def odd_texts(n: int) -> list:
    rng = random.Random(12)
    return [None, "", " ", "▁", "a▁b", "the the the", "the the the", "\n" * 50, "x" * 3000] + [
        "".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 25))) for _ in range(n)]


def tokens(text, byte_level, pieces):
    """Ids with the bytes they cover, from the libraries and vocabularies alone."""
    if not text:
        return None
    table = T.byte_of_character()
    out = []
    for ids, render in ((byte_level.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(table[c] for c in byte_level.id_to_token(i))),
                        (pieces.encode(text), lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                         else pieces.id_to_piece(i).replace("▁", " ").encode())):
        spans, at = [], 0
        for i in ids:
            spans.append((i, at, at + len(render(i))))
            at = spans[-1][2]
        if b"".join(render(i) for i in ids) != (" " + text).encode():
            return None
        out.append(spans)
    return out


def expected(texts):
    import sentencepiece
    byte_level = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], T.BYTE_VOCABULARY))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], T.PIECE_VOCABULARY))
    found = []
    for text in texts:
        both = tokens(text, byte_level, pieces)
        if both is None:
            found.append(None)
            continue
        a, b = both
        links = [(x, y) for x, i, j in a for y, k, m in b if i < m and k < j]
        groups, cuts = [], sorted({j for _, _, j in a} & {j for _, _, j in b})
        for low, high in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(i) for i, _, end in side if low < end <= high) for side in (a, b)))
        found.append((len(a), len(b), links, groups))
    held = Counter(pair for x in found if x for pair in set(x[2]))
    highest = defaultdict(int)
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    for x in found:
        if x is None:
            yield 0, 0, 0, 0, 0, 0, ""
        else:
            yield (x[0], x[1], len(x[3]), len(x[2]), sum(held[p] == highest[p[0]] for p in x[2]), sum(held[p] for p in x[2]),
                   hashlib.sha256(";".join(x[3]).encode()).hexdigest())


def test_statistics_equal_a_plain_version(spark, monkeypatch):
    texts = odd_texts(150)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, block string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in T.link_statistics(docs, T.read_tokenizers()).collect()}
    for i, want in enumerate(expected(texts)):
        assert got[i] == want, texts[i]
    assert len(got) == len(texts)
    assert T.link_statistics(docs.limit(0), T.read_tokenizers()).count() == 0


def test_ids_of_any_type_may_repeat_or_be_null(spark):
    docs = spark.createDataFrame([("a", "some text"), ("a", "some text"), (None, "other"), ("b", None)], "name string, body string")
    rows = T.link_statistics(docs, T.read_tokenizers(), "name", "body").collect()
    assert sorted((r.doc_id or "", r.n_links > 0) for r in rows) == [("", True), ("a", True), ("a", True), ("b", False)]
    full = {r.doc_id: r for r in T.align_documents(docs, T.read_tokenizers(), "name", "body").collect()}
    assert full["b"].a_ids == full["b"].b_group_ends == []
    assert full["a"].a_group_ends[-1] == len(full["a"].a_ids) and full["a"].b_group_ends[-1] == len(full["a"].b_ids)


def test_very_long_white_space():
    aligner = T.Aligner(*T.read_tokenizers())
    x = aligner.align(["a" + " " * 1_000_000 + "b"])
    assert x.bytes_a[-1] == x.bytes_b[-1] == 1_000_003


@pytest.mark.parametrize("seed", range(5))
def test_cuts_are_all_common_ends(seed):
    rng = np.random.default_rng(seed)
    a_all, b_all, a_ends, b_ends, want, base = [], [], [], [], [], 0
    for _ in range(60):
        n = int(rng.integers(0, 200))
        if n:
            a, b = (np.union1d(rng.choice(n, int(rng.integers(0, n)), replace=False) + 1, [n]) for _ in range(2))
            if seed == 4:  # no shared end but the last
                a, b = a[(a % 2 == 0) | (a == n)], b[(b % 2 == 1) | (b == n)]
            want += [base + x for x in np.intersect1d(a, b)]
            a_all += [base + x for x in a]
            b_all += [base + x for x in b]
        base += n
        a_ends.append(len(a_all))
        b_ends.append(len(b_all))
    a, b = np.array(a_all), np.array(b_all)
    cuts_a, cuts_b = T.shared_cuts(a, b, np.array(a_ends), np.array(b_ends))
    assert a[cuts_a - 1].tolist() == b[cuts_b - 1].tolist() == want
