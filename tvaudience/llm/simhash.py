"""Near-duplicate detection with 64-bit SimHash fingerprints.

A fingerprint summarises all word shingles of a text.  Documents whose
fingerprints differ in few bits are linked, and linked documents form groups.

Links are found with pivot distance tables: each distinct fingerprint carries
its precomputed Hamming distances to a fixed set of reference fingerprints.
By the triangle inequality two fingerprints within ``d`` bits differ by at most
``d`` in every entry, so pairs that differ more in any entry are discarded
before the fingerprints themselves are compared.  Pairs are only formed inside
blocks of equal bits: fingerprints within ``d`` bits agree on all but ``d`` of
any set of disjoint bit blocks, so joining on every choice of the remaining
blocks misses no link and never compares all fingerprints with each other.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvaudience.llm.components import connected_components
from tvaudience.llm.exact_dedup import content_hash
from tvaudience.llm.rows import keep_rows
from tvaudience.session import materialize

HASH_SEED = 42
PIVOTS = 16
BIT_BLOCKS = 6
_CHUNK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned fingerprint of one text; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(itertools.islice(words, i, None) for i in range(width)), strict=False))
    counts, total = np.zeros(64, np.int64), len(words) - width + 1
    hash_of = xxhash.xxh64_intdigest
    for _ in range(0, total, _CHUNK):
        hashes = np.array([hash_of(s, HASH_SEED) for s in itertools.islice(shingles, _CHUNK)], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint as a signed long."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
            yield pd.Series(found.view(np.int64))

    return fingerprints(text)


def _distance_table(fingerprint: Column) -> list[Column]:
    """Hamming distances to the reference fingerprints, eight one-byte entries to a long."""
    pivots = [xxhash.xxh64_intdigest(f"pivot {i}".encode(), HASH_SEED) for i in range(PIVOTS)]
    entries = [F.bit_count(fingerprint.bitwiseXOR(F.lit(p - (p >> 63 << 64)))).cast("long") for p in pivots]
    tables = []
    for start in range(0, PIVOTS, 8):
        packed = F.lit(0).cast("long")
        for i, entry in enumerate(entries[start : start + 8]):
            packed = packed.bitwiseOR(F.shiftleft(entry, 8 * i))
        tables.append(packed.alias(f"table{start // 8}"))
    return tables


def _tables_agree(max_bits: int) -> Column:
    """Whether no entry of the two distance tables differs by more than ``max_bits``."""
    agree = F.lit(True)
    for i in range(PIVOTS):
        entry = lambda side: F.shiftright(F.col(f"{side}.table{i // 8}"), i % 8 * 8).bitwiseAND(F.lit(255))
        agree &= F.abs(entry("x") - entry("y")) <= max_bits
    return agree


def _block_keys(fingerprint: Column, max_bits: int) -> Column:
    """One struct (choice, bits) for each choice of blocks that two near fingerprints may share."""
    blocks = BIT_BLOCKS + max(0, max_bits - 2)
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in itertools.pairwise(edges)]
    keys = []
    for n, shared in enumerate(itertools.combinations(masks, blocks - max_bits)):
        mask = sum(shared)
        keys.append(F.struct(F.lit(n).alias("choice"), fingerprint.bitwiseAND(F.lit(mask - (mask >> 63 << 64))).alias("bits")))
    return F.array(*keys)


def near_fingerprints(classes: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``(a, b)`` of nodes whose fingerprints differ in at most ``max_bits`` bits.

    ``classes`` has one row ``(fingerprint, node)`` for each distinct fingerprint.
    """
    keyed = classes.select(
        "node", "fingerprint", *_distance_table(F.col("fingerprint")), F.explode(_block_keys(F.col("fingerprint"), max_bits)).alias("key")
    ).select("key.choice", "key.bits", "node", "fingerprint", "table0", "table1")
    x, y = keyed.alias("x"), keyed.alias("y")
    near = (
        (F.col("x.choice") == F.col("y.choice"))
        & (F.col("x.bits") == F.col("y.bits"))
        & (F.col("x.node") < F.col("y.node"))
        & _tables_agree(max_bits)
        & (F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= max_bits)
    )
    return x.join(y, near).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """``(id, fingerprint, group)`` and ``more`` of each row.

    ``group`` is the first fingerprint of the group with its smallest id: a struct ``(missing, id, fingerprint)``.
    """
    spark = docs.sparkSession
    prints = docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle_words).alias("fingerprint"), *more)
    prints = materialize(spark, prints, "fingerprints")
    # Fingerprints are the nodes, as one id may stand for several texts.  Ids come first so that the smallest node has the smallest id.
    smallest = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    classes = smallest.select("fingerprint", F.struct(F.col("id").isNull().alias("missing"), "id", "fingerprint").alias("node"))
    classes = materialize(spark, classes, "fingerprint_classes")
    groups = connected_components(near_fingerprints(classes, max_bits))
    labelled = classes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("group"))
    return prints.join(labelled, "fingerprint")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's
    own included.  A null text counts as empty; texts without words share the
    zero fingerprint and are linked like any others.  Repeated rows come back
    as often as they occur; rows that share an id are linked by their texts only.
    A null id is kept with its group's component, or null if no document of the
    group has an id.
    """
    return _grouped(docs, shingle_words, max_bits, id_col, text_col).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("group.id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``docs`` with one document, that of the smallest id, for each near-duplicate group.

    Rows that share an id, or have none, are told apart by their texts.
    """
    content = content_hash(F.col(text_col))
    rows = _grouped(docs, shingle_words, max_bits, id_col, text_col, content.alias("content"))
    first = rows.groupBy("group").agg(F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "content")).alias("first"))
    return keep_rows(docs, first.select("first.id", "first.content"), F.col(id_col), content)
