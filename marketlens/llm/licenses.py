"""Licence notices in texts, found by diagonal voting.

Every three words in a row of a text are joined with the places where licence
wordings have the same three words.  Matches of one wording lie on a diagonal:
the place in the text less the place in the wording.  Each match votes for its
diagonal; diagonals a few words apart that continue each other are the same
notice with words added or left out, and are merged.  A notice is reported if
enough of the wording is covered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.staging import document_texts, read_corpus
from marketlens.llm.words import LETTERS_AND_DIGITS, grams, hashes, mapped, slices, split_words

K = 3
MAX_SHIFT = 3       # words that may be added or left out between two stretches of a notice
MIN_COVERAGE = 0.6  # share of a wording that must be found

DOCUMENT = -(2**63)  # stands for the document itself where others have the hash of three words

# Short phrases count only where they stand word for word.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
# Usual wordings of licence notices; parts of them count too.
WORDINGS = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("gpl", "licensed under the gnu general public license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike"),
    ("all-rights-reserved", "all rights reserved"),
)


def word_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words per text, and offsets and hashes of every ``K`` words in a row.

    Words are lower-cased runs of ASCII letters and digits and of any other characters beyond ASCII.
    """
    offsets, codes, distinct = split_words(mapped(texts, LETTERS_AND_DIGITS))
    starts, values = grams(offsets, hashes(distinct)[codes], K)
    return np.diff(offsets), starts, values.astype(np.int64)


def template_grams(spark: SparkSession, phrases=PHRASES, wordings=WORDINGS) -> DataFrame:
    """``(gram, template, label, exact, place, grams)``: a few hundred rows, as many as the templates have words."""
    templates = [(*t, True) for t in phrases] + [(*t, False) for t in wordings]
    _, starts, values = word_grams(pa.array([t[1] for t in templates]))
    rows = [(int(g), i, label, exact, place, int(starts[i + 1] - starts[i])) for i, (label, _, exact) in enumerate(templates)
            for place, g in enumerate(values[starts[i]:starts[i + 1]])]
    return spark.createDataFrame(rows, "gram long, template int, label string, exact boolean, place int, grams int")


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases=PHRASES,
                 wordings=WORDINGS) -> DataFrame:
    """``(row, doc_id, n_words, label, exact, first_word, last_word, score)`` per notice, and one row without
    label for each document, so that those without notice are there too.

    Words count from 0; ``score`` is the share of the wording found.  Null and empty texts have no words.
    """
    spark = docs.sparkSession
    texts = document_texts(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=4 << 20):
            n_words, starts, values = word_grams(batch["text"])
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values))
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], pa.array(n_words), lists],
                                             ["row", "doc_id", "n_words", "grams_here"])

    rolling = texts.mapInArrow(cut, f"row long, doc_id {id_type}, n_words long, grams_here array<long>")
    here = rolling.select("row", "doc_id", "n_words", F.posexplode(F.concat(F.array(F.lit(DOCUMENT)), "grams_here")).alias("at", "gram"))
    templates = template_grams(spark, phrases, wordings)
    itself = spark.range(1).select(F.lit(DOCUMENT).alias("gram"), F.lit(-1).alias("template"), F.lit(None).cast("string").alias("label"),
                                   F.lit(False).alias("exact"), F.lit(-1).alias("place"), F.lit(1).alias("grams"))
    # A document's first entry meets only the row for documents, all others only rows of templates.
    hits = here.join(F.broadcast(templates.unionByName(itself)), "gram").where((F.col("at") == 0) == (F.col("template") < 0))
    diagonals = hits.repartition("row").withColumn("diagonal", F.col("at") - 1 - F.col("place")).groupBy(
        "row", "doc_id", "n_words", "template", "label", "exact", "grams", "diagonal").agg(
        F.count(F.lit(1)).alias("votes"), F.min("place").alias("from"), F.max("place").alias("to"))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -(2**30)).over(along) > MAX_SHIFT)
    merged = diagonals.withColumn("apart", apart.cast("int")).withColumn("notice", F.sum("apart").over(along)).groupBy(
        "row", "doc_id", "n_words", "template", "label", "exact", "grams", "notice").agg(
        F.least(F.sum("votes") / F.first("grams"), F.lit(1.0)).alias("score"),
        F.min(F.col("diagonal") + F.col("from")).alias("first_word"), (F.max(F.col("diagonal") + F.col("to")) + K - 1).alias("last_word"))
    found = F.col("label").isNull() | (F.col("score") >= F.when(F.col("exact"), 1.0).otherwise(MIN_COVERAGE))
    return merged.where(found).select("row", "doc_id", "n_words", "label", "exact", "first_word", "last_word", "score")


def licence_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences named in each document.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score``: the number of places where a short phrase stands word for
    word, the first and last word at which one starts, the labels of those
    phrases, all labels, and the coverage of the best notice.
    """
    exact, label = F.col("exact"), F.col("label")
    listed = lambda which: F.array_join(F.sort_array(F.collect_set(F.when(which, label))), ",")
    return find_notices(docs, id_col, text_col).groupBy("row", "doc_id", "n_words").agg(
        F.count_if(exact).alias("n_base"), F.min(F.when(exact, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("first_word"))).cast("long").alias("last_word"), listed(exact).alias("base_labels"),
        listed(F.lit(True)).alias("labels"), F.coalesce(F.max(F.when(label.isNotNull(), F.col("score"))), F.lit(0.0)).alias("score"),
    ).drop("row")


def licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in every document."""
    return licence_report(read_corpus(spark, tables_dir))
