"""Toxicity by a weighted grammar of clauses.

Words are read as symbols: insult, threat, target (somebody addressed or
named), negation and report (somebody is quoted), with marks between clauses.
A chain of small transducers rewrites them: a threat counts once it has a
target, an insult weighs more when it has one, and both weigh less when they
are denied or quoted.  The transducers are composed into one machine, and only
sentences that hold an insult or a threat run through it.

Insults are a short list of common ones and word stems learnt from labelled
texts: stems of which many different words are found in toxic texts and few in
others.  How much the matched clauses of a text must weigh is learnt too.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.staging import document_texts, read_corpus
from marketlens.llm.words import LETTERS_AND_DIGITS, hashes, mapped, plain, slices, split_words

MAX_LABELLED = 6_000  # labelled texts that are learnt from, chosen by a hash of their ids
MAX_STEMS = 2_000     # learnt stems, the best proven first
SHORTEST_STEM = 3
USES_PER_WORD = 8     # how many uses count for one word, so that a stem needs several words or a word wide use

# Words of the grammar in English, German, French and Spanish.
INSULT, THREAT, TARGET, NEGATION, REPORT, END, PART = "itynr.,"
WORDS = {
    INSULT: """idiot idiots moron morons stupid loser losers scum trash worthless pathetic disgusting clown clowns imbecile dumbass
        dummkopf trottel abschaum versager schwachkopf imbécile crétin connard minable ordure imbécil estúpido estúpida inútil escoria""",
    THREAT: """kill hurt destroy beat burn shoot stab punish töten umbringen schlagen vernichten tuer frapper détruire brûler matar golpear
        destruir quemar""",
    TARGET: """you your yourself u he she they them him her people everyone du dich dir ihr euch sie er tu toi vous ils elle tú te ti
        ustedes ellos ella""",
    NEGATION: """not no never nobody without cannot nicht kein keine keiner nie niemand ohne pas jamais aucun aucune sans nunca jamás nadie
        sin""",
    REPORT: """said says say called calls wrote writes told quoted according allegedly sagte sagt nannte schrieb laut dit disait appelé
        écrit selon dijo dice llamó escribió según""",
}
SYMBOL_OF = {word: symbol for symbol, words in WORDS.items() for word in words.split()}
LISTED_WEIGHT = 3.0  # of a listed insult or a threat, as a log odds ratio like those learnt

# How a clause changes the weight of the insult or threat in it.
AIMED, DENIED, QUOTED = "y", "-", '"'
FACTOR = {AIMED: 1.5, DENIED: 0.4, QUOTED: 0.5}

Transducer = Callable[[str, str], tuple[str, str]]  # (state, symbol) to (next state, output); the first state is empty


def aim(state: str, symbol: str) -> tuple[str, str]:
    """Lets threats pass once there is a target, and marks what has one."""
    kind = symbol[:1]
    if kind == END:
        return "", symbol
    if kind == TARGET:
        return TARGET, THREAT + AIMED if state == THREAT else symbol
    if kind == THREAT:
        return (state, symbol + AIMED) if state == TARGET else (THREAT, "")
    return state, symbol + AIMED if kind == INSULT and state == TARGET else symbol


def deny(state: str, symbol: str) -> tuple[str, str]:
    """Marks what follows a negation in the same part of a sentence."""
    kind = symbol[:1]
    if kind in (END, PART, NEGATION):
        return NEGATION if kind == NEGATION else "", symbol
    return state, symbol + DENIED if kind in (INSULT, THREAT) and kind and state else symbol


def quote(state: str, symbol: str) -> tuple[str, str]:
    """Marks what follows a word of reporting in the same sentence."""
    kind = symbol[:1]
    if kind in (END, REPORT):
        return REPORT if kind == REPORT else "", symbol
    return state, symbol + QUOTED if kind in (INSULT, THREAT) and kind and state else symbol


def compose(*chain: Transducer) -> dict[tuple[int, str], tuple[int, float]]:
    """One machine for a chain of transducers: ``(state, symbol)`` to ``(next state, factor)`` for all states it can reach.

    The factor is that of an insult or threat which matches with the symbol, else 0.
    """
    numbers, table = {("",) * len(chain): 0}, {}
    todo = list(numbers)
    while todo:
        states = todo.pop()
        for symbol in (*WORDS, END, PART):
            after, out = [], symbol
            for transducer, state in zip(chain, states):
                state, out = transducer(state, out)
                after.append(state)
            if tuple(after) not in numbers:
                numbers[tuple(after)] = len(numbers)
                todo.append(tuple(after))
            matched = float(out[:1] in (INSULT, THREAT)) if out else 0.0
            table[numbers[states], symbol] = numbers[tuple(after)], matched * float(np.prod([FACTOR[mark] for mark in out[1:]]))
    return table


GRAMMAR = compose(aim, deny, quote)

# Marks between and within sentences become words of their own; other characters in ASCII but letters and "'" part words.
END_MARK, PART_MARK = "\x01", "\x02"
ENDS, PARTS = r"[.!?;\n…¿¡]+", r'[,:"“”„«»()]+'
CHARACTERS = LETTERS_AND_DIGITS.copy()
CHARACTERS[48:58] = 32
CHARACTERS[[1, 2, 39]] = [1, 2, 39]


def sentence_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Lower-case words and marks of each text: ``(offsets, codes, distinct words)``."""
    texts = pc.utf8_lower(mapped(texts, np.where(np.isin(np.arange(256), (1, 2)), 32, np.arange(256)).astype(np.uint8)))
    for pattern, mark in ((ENDS, END_MARK), (PARTS, PART_MARK)):
        texts = pc.replace_substring_regex(texts, pattern, f" {mark} ")
    offsets, codes, distinct = split_words(mapped(plain(texts), CHARACTERS))
    return offsets, codes, distinct.to_pylist()


@dataclass(frozen=True)
class Judge:
    """What was learnt: weights of stems, and how a text's weight becomes a score."""

    stems: dict[str, float]
    base: float = -2.2
    slope: float = 0.8

    def meaning(self, word: str, lengths: list[int]) -> tuple[str, float]:
        """A word's symbol, if it has one, and its weight."""
        if word in (END_MARK, PART_MARK):
            return END if word == END_MARK else PART, 0.0
        if "'" in word:
            if word.endswith("n't"):
                return NEGATION, 0.0
            word = word.strip("'").rsplit("'", 1)[-1]
        symbol = SYMBOL_OF.get(word, "")
        if symbol in (INSULT, THREAT):
            return symbol, LISTED_WEIGHT
        for n in lengths:
            weight = self.stems.get(word[:n])
            if weight and len(word) >= n:
                return INSULT, weight
        return symbol, 0.0

    def weights(self, texts: pa.Array) -> np.ndarray:
        """The summed weight of all matched clauses of each text."""
        offsets, codes, distinct = sentence_words(texts)
        lengths = sorted(set(map(len, self.stems)))
        meanings = [self.meaning(w, lengths) for w in distinct] or [("", 0.0)]
        symbols, weights = np.array([m[0] for m in meanings]), np.array([m[1] for m in meanings])
        out = np.zeros(len(texts))
        said = np.flatnonzero((symbols != "")[codes]) if len(codes) else np.zeros(0, np.int64)
        text = np.searchsorted(offsets, said, "right") - 1
        symbol, weight = symbols[codes[said]], weights[codes[said]]
        sentence = np.cumsum((np.diff(text, prepend=-1) > 0) | (np.concatenate([[""], symbol[:-1]]) == END)) if len(said) else said
        hot = np.isin(sentence, sentence[np.isin(symbol, (INSULT, THREAT))])
        state, before, threat = 0, -1, LISTED_WEIGHT
        for i, s, k, w in zip(text[hot].tolist(), symbol[hot].tolist(), sentence[hot].tolist(), weight[hot].tolist()):
            state, factor = GRAMMAR[state if k == before else 0, s]
            out[i] += factor * (w or threat)
            before = k
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.base + self.slope * np.log1p(self.weights(texts)) * 2)))


def learn_stems(known: DataFrame) -> dict[str, float]:
    """Stems that mark toxic texts, from ``(text, label)``, with their weights as log odds ratios.

    A stem is proven by the words that begin with it: each counts its uses
    after different words, up to ``USES_PER_WORD``, so copies of a text prove no
    more than the text.  It must be more telling than chance would make the
    best of so many words.  Of a stem and its continuations the best proven one
    is kept, the longest if they are equal.
    """
    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            offsets, codes, distinct = sentence_words(batch["text"])
            if not len(codes):
                continue
            after = (hashes(pa.array(distinct, pa.string())) % np.uint64(63)).astype(np.int64)[np.concatenate([codes[:1], codes[:-1]])]
            label = np.repeat(batch["label"].to_numpy(), np.diff(offsets))
            each = np.unique((codes.astype(np.int64) * 2 + label) * 63 + after)
            yield pa.RecordBatch.from_arrays([pc.take(pa.array(distinct, pa.string()), pa.array(each // 126)),
                                              pa.array(each // 63 % 2), pa.array(1 << each % 63)], ["word", "label", "after"])

    def uses_with(label: int) -> Column:
        different = F.bit_count(F.coalesce(F.bit_or(F.when(F.col("label") == label, F.col("after"))), F.lit(0)))
        return F.least(different, F.lit(USES_PER_WORD))

    words = known.mapInArrow(uses, "word string, label long, after long").groupBy("word").agg(
        uses_with(1).alias("toxic"), uses_with(0).alias("clean"))
    stems = words.where(F.length("word") >= SHORTEST_STEM).select(
        F.explode(F.transform(F.sequence(F.lit(SHORTEST_STEM), F.length("word")), lambda n: F.left("word", n))).alias("stem"), "toxic", "clean")
    toxic, clean, n_words = words.agg(F.sum("toxic"), F.sum("clean"), F.count("word")).first()
    if not toxic or not clean:
        return {}
    share = toxic / (toxic + clean)
    of_toxic = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    proof = F.col("toxic") * F.log(of_toxic / share) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - of_toxic) / (1 - share))).otherwise(0)
    proven = stems.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(
        "toxic > clean").withColumn("proof", proof).where(F.col("proof") > float(np.log(n_words)))
    kept: dict[str, float] = {}
    parents: dict[str, int] = defaultdict(int)
    for row in proven.orderBy(F.desc("proof"), F.desc(F.length("stem")), "stem").limit(MAX_STEMS * 10).collect():
        prefixes = [row.stem[:n] for n in range(SHORTEST_STEM, len(row.stem) + 1)]
        if len(kept) < MAX_STEMS and not parents[row.stem] and not any(p in kept for p in prefixes):
            kept[row.stem] = float(np.log((row.toxic + 0.5) / (row.clean + 0.5) * (1 - share) / share))
            for p in prefixes:
                parents[p] += 1
    return kept


def calibrated(stems: dict[str, float], weights: np.ndarray, labels: np.ndarray) -> Judge:
    """Fit how weights become scores by logistic regression, held near the default where there are few labels."""
    start = np.array([Judge.base, Judge.slope])
    x, at = np.column_stack([np.ones(len(weights)), 2 * np.log1p(weights)]), start.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ at))
        slope = x.T @ (p - labels) + (at - start)
        at = at - np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.eye(2), slope)
    return Judge(stems, float(at[0]), float(max(at[1], 0.1)))


def learn(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> Judge:
    """Learn from ``labels`` of ``(doc_id, label)``, 1 for toxic; rows without id or label are left out.

    At most ``most`` labelled texts are used.  Without any, the listed words decide.
    """
    chosen = labels.where("label in (0, 1) and doc_id is not null").orderBy(F.xxhash64("doc_id"), "label").limit(most)
    known = docs.join(F.broadcast(chosen.select("doc_id", F.col("label").cast("int").alias("label"))), "doc_id").select("text", "label")
    judge = Judge(learn_stems(known))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(judge.weights(batch["text"])), batch["label"]], ["weight", "label"])

    got = known.mapInArrow(weigh, "weight double, label int").toArrow()
    return calibrated(judge.stems, got["weight"].to_numpy(), got["label"].to_numpy()) if len(got) else judge


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   most: int = MAX_LABELLED) -> DataFrame:
    """``(doc_id, score)`` per document, from 0 to 1 (toxic); null and empty texts score lowest.

    Rows repeated under one id are scored each for itself; an empty table gives an empty one.
    """
    texts = document_texts(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(learn(texts, labels, most))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(shared.value.scores(batch["text"]))], ["doc_id", "score"])

    return texts.mapInArrow(judge, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are kept for measuring the scores: a quarter, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``; labels of documents held out aren't learnt from."""
    learnt = labels.where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    return score_toxicity(docs, learnt).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity_scores(read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "labels"))
