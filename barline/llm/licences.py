"""Licence notices in documents, by a positional index of rare words.

Every notice in NOTICES is indexed by its rarest words: those in the fewest documents of the
corpus at hand. Where two of them stand in a document as far apart as in the notice, the
notice is placed there, and its key phrase must stand in full at its own place. Bare licence
names (PHRASES) are counted besides.

NULL and empty texts have no words, no labels and a score of 0. Repeated rows give repeated
results. Everything about one document is decided in its own row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.llm.storage import documents

#: Label and name of a licence.
PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}
#: Label, words of a usual notice, and the phrase in it that must stand in full.
NOTICES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy",
     "permission is hereby granted"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("gpl", "licensed under the gnu general public license version 3", "gnu general public license"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("bsd", "redistribution and use in source and binary forms with or without modification",
     "source and binary forms"),
    ("reserved", "all rights reserved", "all rights reserved"),
    ("mpl", "mozilla public license", "mozilla public license"),
    ("isc", "isc license", "isc license"),
    ("isc", "for any purpose with or without fee is hereby granted", "with or without fee"),
    ("epl", "eclipse public license", "eclipse public license"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("agpl", "gnu affero general public license", "affero general public license"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("unlicense", "free and unencumbered software released into the public domain",
     "free and unencumbered software"),
]
RARE = 3


def plain_words(text: str = "text") -> Column:
    """Words of letters, digits and non-ASCII characters, with A-Z in lower case."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                        "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"), F.lit(1))


def rare_words(docs: DataFrame) -> dict[str, int]:
    """In how many documents each word of the notices stands: a row for each such word."""
    asked = sorted({w for _, notice, _ in NOTICES for w in notice.split()})
    found = (docs.select(F.explode(F.array_intersect(
        plain_words(), F.array(*map(F.lit, asked)))).alias("word")).groupBy("word").count())
    return dict.fromkeys(asked, 0) | {r["word"]: r["count"] for r in found.collect()}


def _share_in_place(notice: list[str]):
    """From where a notice begins to the share of its words that stand in place."""
    def share(start: Column) -> Column:
        same = [(F.when(start + i >= 0, F.get("words", start + i)).eqNullSafe(w)).cast("int")
                for i, w in enumerate(notice)]
        return reduce(lambda a, b: a + b, same) / len(notice)
    return share


def scan_licences(docs: DataFrame) -> DataFrame:
    """Per document: ``n_words``, bare names (``n_base``, ``first_word``, ``last_word``,
    ``base_labels``), all ``labels``, and the ``score``: the largest share of a notice's words
    that stand in place, or a half for a bare name."""
    counts = rare_words(docs)
    index = [sorted(set(notice.split()), key=lambda w: (counts[w], w))[:RARE]
             for _, notice, _ in NOTICES]
    asked = {w for words in index for w in words} | {w for p in PHRASES.values() for w in p.split()}
    marks = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                     lambda x: x["word"].isin(sorted(asked)))
    df = docs.select("doc_id", plain_words().alias("words"))
    df = df.select("doc_id", "words", F.size("words").cast("long").alias("n_words"),
                   marks.alias("marks"))

    def starts(word: str, place: int) -> Column:
        """Where a phrase would begin that has the word at ``place``."""
        return F.transform(F.filter("marks", lambda x: x["word"] == word), lambda x: x["at"] - place)

    names = {label: reduce(F.array_intersect, [starts(w, i) for i, w in enumerate(p.split())])
             for label, p in PHRASES.items()}
    df = df.select("*", *(places.alias(f"name_{label}") for label, places in names.items()))
    shares = []
    for (_, notice, key), rare in zip(NOTICES, index):
        words, phrase = notice.split(), key.split()
        offset = notice[:notice.index(key)].count(" ")
        lists = [starts(w, words.index(w)) for w in rare]
        pairs = [F.array_intersect(a, b) for i, a in enumerate(lists) for b in lists[i + 1:]]
        placed = F.filter(reduce(F.array_union, pairs), lambda s: (s + offset >= 0) & (
            F.slice("words", F.greatest(s + offset + 1, F.lit(1)), len(phrase))
            == F.array(*map(F.lit, phrase))))
        share = F.transform(placed, _share_in_place(words))
        shares.append(F.coalesce(F.array_max(share), F.lit(0.0)))
    df = df.select("doc_id", "n_words", *(f"name_{label}" for label in PHRASES),
                   F.array(*shares).alias("shares"))
    places = F.concat(*(f"name_{label}" for label in PHRASES))
    base = F.array_compact(F.array(*(F.when(F.size(f"name_{label}") > 0, label)
                                     for label in PHRASES)))
    own = F.array_compact(F.array(*(F.when(F.col("shares")[i] > 0, label)
                                    for i, (label, _, _) in enumerate(NOTICES))))
    return df.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, own)), ",").alias("labels"),
        F.greatest(F.array_max("shares"), F.when(F.size(places) > 0, 0.5).otherwise(0.0))
        .alias("score"))


def run_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Scan all documents for licence names and notices."""
    return scan_licences(documents(spark, folder))
