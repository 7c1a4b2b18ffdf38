"""Licence notices against a plain search. All texts are made up."""

import random
import re

from marketlens.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plainly(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(at, label) for label, phrase in licenses.PHRASES for at in range(len(words))
              if words[at:at + len(phrase.split())] == phrase.split()]
    return len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None, ",".join(sorted({p[1] for p in places}))


def test_phrases_are_found_word_for_word(spark):
    rng = random.Random(2)
    parts = ["under the MIT License", "Apache License, Version 2.0", "CC BY-NC", "cc", "by", "nc", "under", "the", "mit", "é", "É", " ", "-", "\n",
             "license", "version 2", "\U0001f600", "x1"]
    texts = [None, "", "cc", "cc by", "CC-BY-NC", "cc by nc by nc", "w " * 30_000 + "cc by nc"] + [
        rng.choice([" ", "-", ", "]).join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(600)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, label string, template int")
    got = {r.doc_id: r for r in licenses.licence_report(docs.repartition(5)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plainly(text), text
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1
    assert licenses.licence_report(docs.limit(0)).count() == 0


def test_altered_notices_are_merged_from_their_parts(spark):
    text = ("so Permission is hereby granted, free of charge, to any other person obtaining a copy of this fine software "
            "and associated documentation files (the")
    docs = spark.createDataFrame([(1, text), (2, "granted to any person")], "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.licence_report(docs).collect()}
    assert (got[1].labels, got[1].n_base, got[2].labels) == ("mit", 0, "")
