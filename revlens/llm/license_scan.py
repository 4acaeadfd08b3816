"""Find license notices in texts by diagonal voting.

Every sequence of three words in a text is joined by its hash to the places where it stands in known notices. Each match
votes for a diagonal, which is its place in the text minus its place in the notice: all words of one copied notice vote for the same. An
inserted or missing word moves the rest of a copy to a neighbouring diagonal, so neighbours are counted together. A copy is accepted by the share of the notice's words that it has.

Everything is made of Spark's own functions, and the notices are a small constant table, so only matches are shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words in a sequence; no notice may be shorter.
WIDTH = 3
#: Diagonals this far apart are counted together.
SLACK = 4
#: Stands before the hashes of every text, so that texts without a match stay in the result.
HEAD = 0


class Notice(NamedTuple):
    """Words by which a license is recognised: all of them in a row, or, if not ``exact``, most of them."""

    label: str
    text: str
    exact: bool = False


#: Phrases that name a license.
PHRASES = (
    Notice("mit", "under the mit license", True),
    Notice("apache-2", "apache license version 2", True),
    Notice("cc-by-nc", "cc by nc", True),
)

#: How widespread licenses begin, or how they ask to be named.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Notice("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    Notice("gpl", "is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    Notice("gpl", "licensed under the gnu general public license"),
    Notice("lgpl", "it under the terms of the gnu lesser general public license as published by the free software foundation"),
    Notice("agpl", "it under the terms of the gnu affero general public license as published by the free software foundation"),
    Notice("mpl-2", "this source code form is subject to the terms of the mozilla public license"),
    Notice("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    Notice("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    Notice("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain"),
)


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, in lower case; none for NULL."""
    found = F.regexp_extract_all(F.lower(text), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def notice_places(spark: SparkSession, notices: tuple[Notice, ...]) -> DataFrame:
    """(hash, sequence, place, notice, label, exact, length) for each sequence of each notice, and the row of :data:`HEAD`."""
    rows: list[tuple] = [(None,) * 6]
    for number, notice in enumerate(notices):
        own = notice.text.split()
        if len(own) < WIDTH:
            raise ValueError(f"a notice needs {WIDTH} words or more: {notice.text!r}")
        rows += [(own[i : i + WIDTH], i, number, notice.label, notice.exact, len(own)) for i in range(len(own) - WIDTH + 1)]
    table = spark.createDataFrame(rows, "sequence array<string>, place int, notice int, label string, exact boolean, length int")
    hashed = F.xxhash64(*(F.get("sequence", F.lit(i)) for i in range(WIDTH)))
    return table.withColumn("hash", F.when(F.col("notice").isNull(), F.lit(HEAD).cast("long")).otherwise(hashed))


def find_notices(
    documents: DataFrame, notices: tuple[Notice, ...] = PHRASES + NOTICES, key: str = "doc_id", text: str = "text", least: float = 0.8
) -> DataFrame:
    """(key, n_words, notices) for every row of ``documents``: its number of words and the notices found, by place, as an array of
    (first_word, label, exact, score). The score is the share of the notice's words that are there, at least ``least``.

    NULL and empty texts have no words and no notices. Rows that repeat a key are searched each on its own."""
    own = words(F.col(text))
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), own.alias("words"))

    def sequence_hash(word: Column, at: Column) -> Column:
        return F.xxhash64(word, *(F.get("words", at + i) for i in range(1, WIDTH)))

    hashes = F.concat(F.array(F.lit(HEAD).cast("long")), F.transform("words", sequence_hash))
    each = rows.withColumn("hashes", hashes).select("row", "key", "words", F.posexplode("hashes").alias("at", "hash"))
    same = (F.slice("words", F.greatest("at", F.lit(1)), WIDTH) == F.col("sequence")) | ((F.col("at") == 0) & F.col("notice").isNull())
    matches = each.join(F.broadcast(notice_places(documents.sparkSession, notices)), "hash").where(same)

    document = ["row", "key", "n_words"]
    votes = (
        matches.select("row", "key", F.size("words").alias("n_words"), "notice", "label", "exact", "length", "place", (F.col("at") - 1 - F.col("place")).alias("diagonal"))
        .groupBy(*document, "notice", "label", "exact", "length", "diagonal")
        .agg(F.collect_set("place").alias("places"))
    )
    near = Window.partitionBy("row", "notice").orderBy("diagonal").rangeBetween(-SLACK, SLACK)
    around = F.collect_list(F.struct(F.size("places").alias("n"), (-F.col("diagonal")).alias("back"), "places")).over(near)
    alone = F.filter("around", lambda d: d["back"] == -F.col("diagonal"))
    counted = F.when(F.col("exact"), alone).otherwise(F.col("around"))
    covered = F.array_distinct(F.flatten(F.transform(F.flatten(counted["places"]), lambda p: F.sequence(p, p + WIDTH - 1))))
    # Of neighbouring diagonals, the one with the most votes stands for the copy, and the first among equals.
    leads = F.col("exact") | (F.array_max(F.transform("around", lambda d: F.struct(d["n"], d["back"])))["back"] == -F.col("diagonal"))
    scored = votes.withColumn("around", around).withColumn("score", F.size(covered) / F.col("length"))
    enough = F.col("score") >= F.when(F.col("exact"), 1.0).otherwise(least)
    span = F.struct(F.greatest("diagonal", F.lit(0)).alias("first_word"), "label", "exact", "score")
    found = scored.groupBy(*document).agg(F.sort_array(F.collect_list(F.when(leads & enough, span))).alias("notices"))
    return found.select(F.col("key").alias(key), "n_words", "notices")
