"""Licence notices in documents, found by their rarest words.

Every licence is known by notices: texts with one mandatory key phrase each.  The
corpus tells how rare each licence word is.  A file is looked up by the rarest
words of the key phrases alone; each hit, less the word's place in the notice,
says where the notice would begin.  Places on which the words agree are then
checked for the whole key phrase.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paddock.llm.common import ascii_lower, staged

BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Label, notice, its mandatory key phrase.  Short names come first: for these the phrase is the notice.
PHRASES = (
    ("mit", "under the mit license", "under the mit license"),
    ("apache-2", "apache license version 2", "apache license version 2"),
    ("cc-by-nc", "cc by nc", "cc by nc"),
)
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    ("apache-2", "licensed under the apache license version 2 0", "licensed under the apache license version 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    ("gpl-3", "gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-2", "gnu general public license version 2", "gnu general public license version 2"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2"),
    ("cc-by-sa", "creative commons attribution share alike license", "creative commons attribution share alike"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee", "permission to use copy modify and or distribute this software"),
)
#: Words of each key phrase by which files are looked up.
LOOKED_UP = 2


def licence_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: tuple = PHRASES, notices: tuple = NOTICES) -> DataFrame:
    """(id, n_words, n_base, first_word, last_word, base_labels, labels, score).

    ``n_base`` counts the places of ``phrases``; the first and last of them are
    word numbers from 0, null if there is none.  ``labels`` also has those of
    ``notices``.  ``score`` is the largest share of a found notice's words that
    stand in their places, 0 if none is found.  Null texts count as empty, and
    every repeated row gets the findings of one.  Rows without an id are kept.
    """
    templates = [(n, label, notice.split(), key.split(), n < len(phrases)) for n, (label, notice, key) in enumerate((*phrases, *notices))]
    vocabulary = sorted({w for t in templates for w in t[3]})
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    files = docs.select(F.col(id_col).alias("id"), F.array_remove(F.split(text, BREAKS), "").alias("words"))

    spark = docs.sparkSession
    rarity = files.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("word")).groupBy("word").agg(F.count("*").alias("files"))
    postings = spark.createDataFrame([(t[0], w, i) for t in templates for i, w in enumerate(t[3])], "template int, word string, offset int")
    rarest = F.row_number().over(Window.partitionBy("template").orderBy(F.coalesce("files", F.lit(0)), "offset"))
    # At most LOOKED_UP rows a template, so the index is as small as the list of notices.
    index = staged(postings.join(rarity, "word", "left").withColumn("rank", rarest).where(F.col("rank") <= LOOKED_UP).select("template", "word", "offset"), "licence-index")

    literal = lambda words: F.array(*map(F.lit, words))
    pick = lambda f: reduce(lambda rest, t: F.when(F.col("template") == t[0], f(t)).otherwise(rest), templates[::-1], F.lit(None))
    start = F.col("pos") - F.col("offset")
    whole = pick(lambda t: F.slice("words", F.greatest(start + 1, F.lit(1)), len(t[3])) == literal(t[3]))
    lead = {t[0]: next(i for i in range(len(t[2])) if t[2][i : i + len(t[3])] == t[3]) for t in templates}
    around = lambda t: F.slice("words", F.greatest(F.col("start") + 1 - lead[t[0]], F.lit(1)), len(t[2]))
    alike = pick(lambda t: F.size(F.filter(F.arrays_zip(around(t).alias("a"), literal(t[2]).alias("b")), lambda x: x["a"] == x["b"])) / len(t[2]))
    hits = (
        files.select("id", "words", F.posexplode("words").alias("pos", "word")).join(F.broadcast(index), "word")
        .where((start >= 0) & whole).select("id", "template", start.alias("start"), "offset", "words")
        .withColumn("alike", alike).groupBy("id", "template", "start").agg(F.size(F.collect_set("offset")).alias("agreeing"), F.max("alike").alias("alike"))
        .join(F.broadcast(index.groupBy("template").agg(F.count("*").alias("asked"))), "template").where("agreeing = asked")
    )
    base = F.col("template") < len(phrases)
    label = pick(lambda t: F.lit(t[1]))
    joined = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    found = hits.groupBy(F.col("id").alias("found_in")).agg(
        F.sum(base.cast("long")).alias("n_base"), F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"), F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(F.when(base, label)).alias("base_labels"), joined(label).alias("labels"), F.max("alike").alias("score"),
    )
    return files.select("id", F.size("words").cast("long").alias("n_words")).join(found, F.col("id").eqNullSafe(F.col("found_in")), "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )
