"""Best-fit packing of documents into training sequences.

Documents are cut into pieces of at most ``capacity`` words.  Each piece goes
into the fullest sequence that still has room for it and that it does not
conflict with: a sequence never holds two copies of one text, and only a few
pieces of one source, or more if the mix has hardly any other.  Open sequences are kept in order of the room they have
left, each with one bitmap of the sources and one of the duplicate clusters it
holds; the search starts at the tightest room and moves on to the next wider
one until a compatible sequence turns up.

Pieces are dealt at random into groups of bounded size that are packed in
parallel, so a common source or text spreads over all groups.
"""

from __future__ import annotations

import bisect
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvaudience.llm.rows import one_spaced, word_count
from tvaudience.session import materialize

CAPACITY = 2048
PER_SOURCE = 4
#: How many times its even share of a sequence the commonest source may have at least.
SPARE = 1.5
GROUP_PIECES = 20_000


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int, per_source: int) -> list[tuple[int, int]]:
    """``(sequence, start)`` for each piece, packed in the order given.

    ``sources`` number the sources from 0; each owns ``per_source`` neighbouring
    bits that count its pieces.  ``clusters`` number the duplicate clusters from 1;
    a piece without copies has 0 and no bit.
    """
    open_: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by the room left
    rooms: list[int] = []  # rooms for which there are open sequences, ascending
    source_map: list[int] = []
    cluster_map: list[int] = []
    placed = []
    least = min(sizes, default=0)  # a sequence with less room than this can take nothing more
    slots = (1 << per_source) - 1
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        shift, bit, found = source * per_source, 1 << cluster >> 1, -1
        for room in rooms[bisect.bisect_left(rooms, size) :]:
            for at in range(len(open_[room]) - 1, -1, -1):
                number = open_[room][at]
                if not cluster_map[number] & bit and source_map[number] >> shift & slots != slots:
                    found = number
                    open_[room][at] = open_[room][-1]
                    open_[room].pop()
                    if not open_[room]:
                        rooms.remove(room)
                    break
            if found >= 0:
                break
        if found < 0:
            found, room = len(source_map), capacity
            source_map.append(0)
            cluster_map.append(0)
        placed.append((found, capacity - room))
        used = source_map[found] >> shift & slots
        source_map[found] |= (used + 1) << shift  # fills the lowest free bit
        cluster_map[found] |= bit
        if room - size >= max(1, least):
            if not open_[room - size]:
                bisect.insort(rooms, room - size)
            open_[room - size].append(found)
    return placed


def _pack_group(capacity: int, per_source: int):
    def pack(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["words", "place", "id", "first_word"], ascending=[False, True, True, True]).reset_index(drop=True)
        sources = pd.factorize(pieces["source"], use_na_sentinel=False)[0]
        clusters = pd.factorize(pieces["cluster"], use_na_sentinel=False)[0]
        counts = np.bincount(clusters)
        bits = np.cumsum(counts > 1) * (counts > 1)
        # Where one source has most pieces, sequences could not be filled with a few of each.
        even_share = np.bincount(sources).max() * capacity / pieces["words"].sum()
        limit = max(per_source, math.ceil(SPARE * even_share))
        found = best_fit(pieces["words"].tolist(), sources.tolist(), bits[clusters].tolist(), capacity, limit)
        pieces["sequence"], pieces["start"] = zip(*found, strict=True)
        return pieces[["id", "first_word", "words", "part", "sequence", "start"]]

    return pack


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    capacity: int = CAPACITY,
    per_source: int = PER_SOURCE,
) -> DataFrame:
    """One row per piece: id, ``first_word``, ``words``, ``sequence_id`` and ``start``, its first place there.

    Pieces cover every word of every document exactly once.  Only documents of
    more than ``capacity`` words are cut, into full sequences and a remainder.
    A document without words (or a null text) has one row with null
    ``sequence_id`` and ``start``.  Repeated rows are copies: they never share a
    sequence.  A null source is a source of its own.
    """
    spark = docs.sparkSession
    sized = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.xxhash64(one_spaced(text_col)).alias("cluster"),
        word_count(one_spaced(text_col)).alias("length"),
    )
    # Rows that repeat another in all of these are numbered, so that each is a document of its own.
    sized = sized.groupBy(*sized.columns).agg(F.count(F.lit(1)).alias("copies"))
    sized = sized.select("id", "source", "cluster", "length", F.explode(F.expr("sequence(1, copies)")).alias("copy"))
    sized = sized.withColumn("place", F.xxhash64("id", "source", "cluster", "copy"))
    sized = materialize(spark, sized, "document_sizes")
    full = sized.where(F.col("length") >= capacity)
    full = full.select("id", "place", F.explode(F.expr(f"sequence(0L, length div {capacity} - 1)")).alias("n")).select(
        "id", (F.col("n") * capacity).alias("first_word"), F.lit(capacity).cast("long").alias("words"),
        F.concat_ws("-", F.lit("full"), "id", F.hex("place"), "n").alias("sequence_id"), F.lit(0).cast("long").alias("start"),
    )
    rest = sized.where(F.col("length") % capacity > 0).select(
        "id", "source", "cluster", (F.col("length") - F.col("length") % capacity).alias("first_word"),
        (F.col("length") % capacity).alias("words"), "place",
    )
    parts = max(1, -(-rest.count() // GROUP_PIECES))
    packed = (
        rest.withColumn("part", F.pmod("place", F.lit(parts)))
        .groupBy("part")
        .applyInPandas(_pack_group(capacity, per_source), _piece_schema(sized))
        .select("id", "first_word", "words", F.concat_ws("-", F.lit("mixed"), "part", "sequence").alias("sequence_id"), "start")
    )
    empty = sized.where("length = 0").select(
        "id", F.lit(0).cast("long").alias("first_word"), F.lit(0).cast("long").alias("words"),
        F.lit(None).cast("string").alias("sequence_id"), F.lit(None).cast("long").alias("start"),
    )
    return full.unionByName(packed).unionByName(empty).withColumnRenamed("id", id_col)


def _piece_schema(sized: DataFrame) -> str:
    return f"id {sized.schema['id'].dataType.simpleString()}, first_word long, words long, part long, sequence long, start long"
