"""Exact duplicates, chat formatting and personal data against plain Python versions.

All texts, chat turns, addresses and numbers here are made up for the tests.
"""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens.llm import chat_format, exact_duplicates, personal_data

DOCS = "doc_id long, text string, kept string, digest string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def docs_of(spark, texts):
    """Documents with extra columns named like an operator's own."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], DOCS)


def test_exact_duplicates_match_plain_grouping(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "a b", "ab ", "a b", "ab", "é \U0001f600", "é\U0001f600", "x" * 50_000] + [
        "".join(rng.choice("ab \n") for _ in range(rng.randrange(6))) for _ in range(300)]
    got = {r.doc_id: r for r in exact_duplicates.find_exact_duplicates(docs_of(spark, texts).repartition(7), fan_in=2).collect()}
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    assert len(got) == len(texts)
    for bare, members in groups.items():
        for _, i in members:
            assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == (
                min(members)[1], len(members), i == min(members)[1], sha(bare))


def test_one_copy_stays_even_of_rows_under_one_id(spark):
    docs = spark.createDataFrame([(1, "a b", "p", "q"), (1, "a b", "p", "q"), (2, "ab", "p", "q"), (None, "c", "p", "q"),
                                  (3, "d", "p", "q")], DOCS)
    left = exact_duplicates.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, "c"), (1, "a b"), (3, "d")]
    assert exact_duplicates.drop_exact_duplicates(docs.limit(0)).count() == 0
    assert exact_duplicates.find_exact_duplicates(docs.limit(0)).count() == 0


CONTROL = "<|im_end|>\n<|im_start|>assistant\n</s>[INST] <\\|im_end|> <\\\\|im_start|> [\\/INST] <<SYS>> <| \\"


def test_chats_read_back_as_they_were(spark):
    rows = [(1, 0, "user", CONTROL), (1, 1, "assistant", CONTROL + CONTROL), (1, 2, "user", None), (2, None, None, "é\n"),
            (2, 3, "my role\n|", ""), (3, 0, "assistant", "")] + [(4, i, ("user", "assistant")[i % 2], f"t{i}\n") for i in range(70)]
    got = {r.conv_id: r for r in chat_format.conversation_digests(
        spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()}
    for conv in (1, 2, 3, 4):
        turns = [((r or ""), (t or "")) for c, _, r, t in rows if c == conv]
        learnt = "".join(t for r, t in turns if r == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learnt), sha(learnt))


def test_messages_without_conversation_id_are_one_conversation(spark):
    rows = [(None, 0, "user", "a"), (None, 1, "assistant", "b"), (0, 0, "user", "c")]
    chats = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    got = {r.conv_id: (r.n_turns, r.turns_sha256) for r in chat_format.conversation_digests(chats).collect()}
    assert got == {None: (2, sha("user\na\nassistant\nb\n")), 0: (1, sha("user\nc\n"))}


def test_circle_of_replies_begins_with_its_smallest_message(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "CERTAIN_ROUNDS", 2)
    replies = [(1, 1, 3), (1, 2, 1), (1, 3, 2), (1, 4, 3), (1, 8, 9), (1, 9, 8), (2, 1, None), (2, 2, 1), (3, 7, 7)]
    messages = spark.createDataFrame([(c, m, p, "user", f"m{m}", 1.0) for c, m, p in replies],
                                     "conv_id int, message_id int, parent_id int, role string, text string, score double")
    rows = chat_format.read_back(chat_format.format_conversations(messages, paths_per_tree=9)).collect()
    assert sorted((r.conv_id, [t.text for t in r.turns]) for r in rows) == [
        (1, ["m1", "m2", "m3", "m4"]), (1, ["m8", "m9"]), (2, ["m1", "m2"]), (3, ["m7"])]


def test_escaped_texts_hold_no_control_strings(spark):
    row = spark.range(1).select(chat_format.escape(F.lit(CONTROL)).alias("e")).withColumn("u", chat_format.unescape("e")).first()
    assert row.u == CONTROL
    assert not any(s in row.e for s in ("<|im_start|>", "<|im_end|>", "</s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_best_branch_of_a_reply_tree(spark):
    # 1 -> 2 -> 4 scores 2/3; 1 -> 3 scores 1; the reply to a missing message stands alone with score 0.
    nodes = [(7, 1, None, "user", "q", 1.0), (7, 2, 1, "assistant", "a", 0.5), (7, 3, 1, "assistant", "b", 1.0),
             (7, 4, 2, "user", "c", 0.5), (7, 9, 8, "user", "lost", 0.0)]
    tree = spark.createDataFrame(nodes, "conv_id int, message_id int, parent_id int, role string, text string, score double")
    got = chat_format.read_back(chat_format.format_conversations(tree, paths_per_tree=3)).orderBy("path_rank").collect()
    assert [[t.text for t in r.turns] for r in got] == [["q", "b"], ["q", "a", "c"], ["lost"]]
    assert [r.loss_text for r in got] == ["b", "a", ""]
    assert chat_format.format_conversations(tree.limit(0)).count() == 0


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    twice = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d // 10 + d % 10 for d in twice)) % 10 == 0


def plainly(text: str) -> list[str]:
    ok = {
        "email": lambda m: True,
        "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d),
        "phone": lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15,
    }
    return [f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items() for m in re.finditer(p, text) if ok[k](m[0])]


def test_personal_data_matches_plain_patterns(spark):
    rng = random.Random(5)
    parts = ["a@b.c", "_x@d.e-f.", "@", ".", "1.2.3.4", "256", "0001.2.3.255", " ", "-", "4111 1111 1111 1111", "4111111111111111",
             "+1 (555) 010-9999", "+", "é", "\U0001f600", "\n", "(", "7", "00", "%", "a.b@c", "378282246310005"]
    texts = [None, "", "1 " * 30_000, "a" * 60_000 + "@", "a@" + "b." * 30_000, "1." * 30_000, "+1" + "(" * 30_000] + [
        "".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(1500)]
    got = {r.doc_id: r for r in personal_data.personal_data_report(docs_of(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        spans = plainly(text or "")
        assert got[i].base_sha256 == sha(",".join(spans)), (text or "")[:200]
        assert [got[i][f"n_{k}"] for k in PLAIN] == [sum(s.startswith(k) for s in spans) for k in PLAIN]
        assert set(spans) <= set(got[i].spans.split(",") if got[i].spans else [])


@pytest.mark.parametrize("text, span", [
    ("Account GB82 WEST 1234 5698 7654 32.", "iban:8:35"), ("GB82WEST12345698765433", None),
    ("social security 123-45-6789", "ssn:16:27"), ("part 123-45-6789", None)])
def test_added_kinds_need_their_checks(spark, text, span):
    assert (personal_data.personal_data_report(docs_of(spark, [text])).first().spans or None) == span
