"""License notices in documents, found by diagonal voting.

Every run of two neighbouring words of a document is hashed and joined with the
places where known notices hold the same two words.  A pair of places votes for
a diagonal: the document position less the notice position.  A notice quoted
word by word puts all its votes on one diagonal; added or missing words move the
rest to a neighbouring one.  Neighbouring diagonals are merged, and a span counts
when its votes cover enough of the notice and all words that tell it from others.
Where spans overlap, every pair of words goes to the span that has most of them, so
a text quoted from one license is not taken for a similar one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tvaudience.llm.rows import text_or_empty, word_count
from tvaudience.session import materialize

#: Phrases that must stand word for word, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Notices that may be quoted loosely, with their labels; words behind a star must be there.
NOTICES = {
    "released under the *mit license": "mit",
    "permission is *hereby *granted free of charge to any person obtaining a copy of this *software": "mit",
    "licensed under the *apache license version 2 0": "apache-2.0",
    "*redistribution and use in source and *binary forms with or without modification are permitted": "bsd",
    "*permission to use copy modify and or *distribute this *software for any purpose": "isc",
    "subject to the terms of the *mozilla public license": "mpl",
    "licensed under the *gnu *general public license": "gpl",
    "licensed under the gnu *lesser general public license": "lgpl",
    "licensed under the gnu *affero general public license": "agpl",
    "no copyright reserved *dedicated to the *public *domain": "public-domain",
    # Usual short wordings.
    "licensed under the *mit license": "mit",
    "under the terms of the *mit license": "mit",
    "licensed under the *apache license": "apache-2.0",
    "under the terms of the *apache license": "apache-2.0",
    "licensed under the *bsd license": "bsd",
    "under the terms of the *bsd license": "bsd",
    "licensed under the *isc license": "isc",
    "licensed under the *mozilla public license": "mpl",
    "under the terms of the *gnu *general public license": "gpl",
    "under the terms of the gnu *lesser general public license": "lgpl",
    "under the terms of the gnu *affero general public license": "agpl",
    "*released into the *public *domain": "public-domain",
    # Creative Commons licenses are told apart by what they ask for.
    "creative commons *attribution": "cc-by",
    "creative commons *attribution *sharealike": "cc-by-sa",
    "creative commons *attribution share *alike": "cc-by-sa",
    "creative commons *attribution *noderivatives": "cc-by-nd",
    "creative commons *attribution *noncommercial": "cc-by-nc",
    "creative commons *attribution non *commercial": "cc-by-nc",
    "creative commons *attribution *noncommercial *sharealike": "cc-by-nc-sa",
    "creative commons *attribution non *commercial share *alike": "cc-by-nc-sa",
    "creative commons *attribution *noncommercial *noderivatives": "cc-by-nc-nd",
    "*cc *by *sa": "cc-by-sa",
    "*cc *by *nd": "cc-by-nd",
    "*cc *by *nc": "cc-by-nc",
    "*cc *by *nc *sa": "cc-by-nc-sa",
    "*cc *by *nc *nd": "cc-by-nc-nd",
    # Whole notices.
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
    "the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish "
    "distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject "
    "to the following conditions the above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the software": "mit",
    "licensed under the *apache license version 2 0 the license you may not use this file except in compliance with the license you may "
    "obtain a copy of the license at http www apache org licenses license 2 0": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions "
    "are met redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer "
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in "
    "the documentation and or other materials provided with the distribution": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that "
    "the above copyright notice and this permission notice appear in all copies": "isc",
    "this source code form is subject to the terms of the *mozilla public license v 2 0 if a copy of the mpl was not distributed with "
    "this file you can obtain one at": "mpl",
    "this program is free software you can redistribute it and or modify it under the terms of the *gnu *general public license as "
    "published by the free software foundation": "gpl",
}
#: How far apart, in words, diagonals are merged at least; long notices allow a word for each ``WORDS_A_GAP`` of theirs.
MERGE_WORDS = 2
WORDS_A_GAP = 8
#: The share of a notice that must be found.
MIN_COVER = 0.75

#: What stands between words, unless it already is one space.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]{2,}|[\x00-\x1F\x21-\x2F\x3A-\x60\x7B-\x7F]"


def spaced_words(text_col: str) -> Column:
    """The text's runs of digits, letters and non-ASCII characters in lower case, one space between them."""
    return F.trim(F.regexp_replace(F.lower(text_or_empty(text_col)), _BETWEEN_WORDS, " "))


def _notice_places(spark: SparkSession) -> DataFrame:
    """One row for each two neighbouring words of each notice; a fixed table of some hundred rows."""
    rows = []
    for exact, notices in ((True, PHRASES), (False, NOTICES)):
        for text, label in notices.items():
            must = [i for i, word in enumerate(text.split()) if word.startswith("*")]
            words = text.replace("*", "").split()
            rows += [(text, label, exact, len(words) - 1, must, i, *words[i : i + 2]) for i in range(len(words) - 1)]
    return spark.createDataFrame(
        rows, "notice string, label string, exact boolean, pairs int, must array<int>, place int, word string, next string"
    )


def license_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per span: id, ``label``, ``exact``, ``start`` (a word position) and ``cover`` (0 to 1)."""
    listed = docs.select(F.col(id_col).alias("id"), F.split(spaced_words(text_col), " ").alias("words"))
    pairs = listed.where("size(words) > 1").select(
        "id", F.posexplode(F.arrays_zip("words", F.expr("slice(words, 2, size(words))").alias("after"))).alias("position", "pair")
    ).select("id", "position", F.col("pair.words").alias("word"), F.col("pair.after").alias("next")).where("next is not null")
    places = _notice_places(docs.sparkSession).select(
        F.xxhash64("word", "next").alias("hash"), F.col("word").alias("own_word"), F.col("next").alias("own_next"),
        "notice", "label", "exact", "pairs", "must", "place",
    )
    votes = (
        pairs.withColumn("hash", F.xxhash64("word", "next"))
        .join(F.broadcast(places), "hash")
        .where("word = own_word and next = own_next")
        .groupBy("id", "notice", "label", "exact", "pairs", "must", (F.col("position") - F.col("place")).alias("diagonal"))
        .agg(F.collect_set("place").alias("places"), F.min("position").alias("start"))
        .where("not exact or size(places) = pairs")
    )
    order = Window.partitionBy("id", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > F.greatest(F.lit(MERGE_WORDS), F.floor(F.col("pairs") / WORDS_A_GAP))), F.lit(True))
    spans = votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(order))
    pairs_of = F.flatten(F.collect_list(F.transform("places", lambda place: F.struct(place.alias("place"), (place + F.col("diagonal")).alias("position")))))
    merged = spans.groupBy("id", "notice", "label", "exact", "pairs", "must", "span").agg(F.min("start").alias("start"), pairs_of.alias("pairs_found"))
    merged = merged.withColumn("places", F.array_distinct("pairs_found.place"))
    known = F.array_union("places", F.transform("places", lambda place: place + 1))
    merged = merged.where(F.size(F.array_except("must", known)) == 0).withColumn("found", F.size("places"))
    merged = materialize(docs.sparkSession, merged.drop("must", "places"), "license_spans")
    # Every pair of the text goes to one loosely quoted notice; one that keeps less than half of its own was part of another.
    most = Window.partitionBy("id", "position").orderBy(F.desc("found"), F.desc(F.col("found") / F.col("pairs")), "notice", "span")
    loose = merged.where(~F.col("exact") & (F.col("found") >= MIN_COVER * F.col("pairs")))
    held = loose.select("*", F.explode(F.array_distinct("pairs_found.position")).alias("position")).withColumn("own", F.row_number().over(most) == 1)
    held = held.groupBy("id", "notice", "span").agg((2 * F.count_if("own") >= F.count("*")).alias("best"))
    spans = merged.join(held, ["id", "notice", "span"], "left").where("exact or best is null or best")
    return spans.select(F.col("id").alias(id_col), "label", "exact", F.col("start").cast("long").alias("start"), (F.col("found") / F.col("pairs")).alias("cover"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``n_words``, the exact phrases found, all labels, and a score.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the exact
    phrases; ``labels`` adds notices of which ``MIN_COVER`` is found, and
    ``score`` is the largest share found of any.  Null texts are empty.  A
    repeated id is taken for one document whose spans are counted together.
    """
    spans = license_spans(docs, id_col, text_col).withColumnRenamed(id_col, "id")
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    found = spans.groupBy("id").agg(
        F.count(F.when(F.col("exact"), 1)).alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("start"))).alias("last_word"),
        joined(F.collect_set(F.when(F.col("exact"), F.col("label")))).alias("base_labels"),
        joined(F.collect_set(F.when(F.col("cover") >= MIN_COVER, F.col("label")))).alias("labels"),
        F.max("cover").alias("score"),
    )
    counted = docs.select(F.col(id_col).alias("id"), word_count(spaced_words(text_col)).alias("n_words"))
    return counted.join(found, "id", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
