"""Exact deduplication of whole texts.

Texts are equal when they are identical after every run of ASCII white space
is replaced by one space.  A 128-bit hash spreads them over the cluster, and
within a hash Spark groups by the text itself, so bytes decide what is equal
and a hash collision never merges two texts.  Copies are folded before the
shuffle: a text with millions of copies crosses the network once per map task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvaudience.llm.rows import keep_rows, single_spaced


def content_hash(text: Column) -> Column:
    """128-bit hash of a text's UTF-8 bytes."""
    return F.unhex(F.md5(text))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    hash_of: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` is the smallest id among the documents with an equal text.  A
    null text counts as empty.  Rows that repeat an id count one by one in
    ``group_size``.  A null id never wins against another id; a group without
    any id has a null ``keep_id`` and its rows stay.  Other columns are not read.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), single_spaced(text_col).alias("body")
    )
    # As a struct the join key is never null, so Spark adds no null filters that would hash every text again.
    key = F.struct("hash", "sha").alias("key")
    groups = (
        texts.groupBy(hash_of(F.col("body")).alias("hash"), "body")
        .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("body", 256).alias("sha"), "keep_id", "group_size")
        .select(key, "keep_id", "group_size")
    )
    members = texts.select("id", hash_of(F.col("body")).alias("hash"), F.sha2("body", 256).alias("sha")).select("id", key)
    return members.join(groups, "key").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("key.sha").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document, that of the smallest id, for each distinct text.

    Rows that share an id (or have none) but differ in text all stay.
    """
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(id_col, "text_sha256")
    return keep_rows(docs, kept, F.col(id_col), F.sha2(single_spaced(text_col), 256))
