"""Mixing sources to target weights.

Every source gets a target number of words.  A source's documents are dealt
into blocks of about equal size, and the blocks a source must deliver, repeats
included, are its exact quota.  A splitting tree spreads the quotas over the
output shards: each node halves its shards and draws from the multivariate
hypergeometric distribution how many blocks of each source go left, as if all
blocks had been shuffled together.  Shards then take disjoint runs of each
source's blocks and order their documents at random.

Each shard walks the tree on its own from the root, with draws seeded by the
node, so the driver only holds one number per source and no node is computed
for all shards at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvaudience.llm.rows import one_spaced, row_hashes, word_count
from tvaudience.session import materialize

BLOCK_WORDS = 50_000
SHARD_WORDS = 5_000_000
#: Sources of few documents get fewer blocks, very large ones larger blocks.
BLOCK_DOCUMENTS = 100
BLOCKS_PER_SOURCE = 100_000
#: What tells documents apart, whatever their ids: the hashes of the row, and a number for rows that are equal.
DOCUMENT = ["hash0", "hash1", "copy"]


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, max_repeats: float) -> list[float]:
    """Targets that share ``total`` by weight, none above ``max_repeats`` times its size.

    What a capped source cannot take is shared again by weight among the rest.
    """
    targets, left, open_ = [0.0] * len(sizes), float(total), [i for i, s in enumerate(sizes) if s]
    while open_:
        weight = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / weight > max_repeats * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = max_repeats * float(sizes[i])
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def source_targets(
    sized: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeats: float = 2.0
) -> list[dict]:
    """One entry per source of ``sized`` (source, words): its documents, size, weight and target.

    Sources are ordered by code point, null last, and take ``weights`` in turn.
    """
    rows = sized.groupBy("source").agg(F.sum("words").alias("size"), F.count(F.lit(1)).alias("documents")).collect()
    rows.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    weight = [float(weights[i % len(weights)]) for i in range(len(rows))]
    sizes = [r["size"] for r in rows]
    targets = share_out(sizes, weight, share * sum(sizes), max_repeats)
    return [r.asDict() | {"no": i, "target": t} for i, (r, t) in enumerate(zip(rows, targets, strict=True))]


def shard_quota(quotas: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of each source for one shard: a walk down the splitting tree."""
    low, high, start, own = 0, shards, np.zeros_like(quotas), quotas
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        total = int(own.sum())
        left = rng.multivariate_hypergeometric(own, total * (middle - low) // (high - low), method="marginals")
        if shard < middle:
            high, own = middle, left
        else:
            low, start, own = middle, start + left, own - left
    return start, own


def _dealt_blocks(spark, quotas: np.ndarray, shards: int, seed: int) -> DataFrame:
    """One row (no, unit, shard) for each block a source delivers."""

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                start, count = shard_quota(quotas, shards, int(shard), seed)
                some = np.flatnonzero(count)
                yield pd.DataFrame({"no": some, "start": start[some], "count": count[some], "shard": shard})

    runs = spark.range(shards).mapInPandas(walk, "no int, start long, count long, shard long")
    return runs.select("no", "shard", F.explode(F.expr("sequence(start, start + count - 1)")).alias("unit"))


def _fit(limit: dict[int, float]):
    """Documents of each source's last block, in random order, that fit into what its target leaves."""

    def fit(block: pd.DataFrame) -> pd.DataFrame:
        room, taken = limit[int(block["no"].iloc[0])], []
        for at, words in enumerate(block.sort_values(["slot", *DOCUMENT])["words"]):
            if 0 < words <= room:
                room -= words
                taken.append(at)
        return block.sort_values(["slot", *DOCUMENT]).iloc[taken]

    return fit


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """The mix, and the sizes it was drawn from.

    The mix has one row for each time a document is taken: the columns
    ``DOCUMENT``, ``words``, ``shard`` and ``slot``, the random place in the shard.  Whole documents are
    taken, at most ``ceil(max_repeats)`` times each, and a source's words stop
    short of its target by less than its smallest document left out.  The sizes
    have one row per document: id, ``DOCUMENT``, ``words``, ``source``, ``source_size`` and
    ``target``.  Null texts have no words and are never taken; a null source is
    a source of its own; rows without an id and repeated rows are documents of their own.  The same
    rows and seed give the same mix on every run.
    """
    spark = docs.sparkSession
    sized = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).cast("string").alias("source"),
        word_count(one_spaced(text_col)).alias("words"),
        *row_hashes(docs),
    )
    sized = sized.groupBy(*sized.columns).agg(F.count(F.lit(1)).alias("copies"))
    sized = sized.select("id", "source", "words", "hash0", "hash1", F.explode(F.expr("sequence(1, copies)")).alias("copy"))
    sized = materialize(spark, sized, "document_sizes")
    sources = source_targets(sized, weights, share, max_repeats)
    for s in sources:
        s["blocks"] = int(max(1, min(s["size"] // BLOCK_WORDS, s["documents"] // BLOCK_DOCUMENTS, BLOCKS_PER_SOURCE)))
        s["rounds"] = int(s["target"] // s["size"]) if s["size"] else 0
        s["rest"] = float(s["target"] - s["rounds"] * s["size"])
    table = spark.createDataFrame(
        [(s["source"], s["no"], s["size"], s["target"], s["blocks"]) for s in sources],
        "source string, no int, source_size long, target double, blocks int",
    )
    placed = sized.join(table, sized["source"].eqNullSafe(table["source"])).select(
        "id", *DOCUMENT, sized["source"], "words", "no", "source_size", "target",
        F.xxhash64(*DOCUMENT, F.lit(seed)).alias("slot"),
        F.pmod(F.xxhash64(*DOCUMENT, F.lit(seed + 1)), F.col("blocks")).alias("block"),
    )
    whole, room = _whole_blocks(placed, sources)
    quotas = np.array([s["rounds"] * s["blocks"] + whole[s["no"]] + (s["rest"] > 0) for s in sources], np.int64)
    shards = max(1, round(sum(s["target"] for s in sources) / SHARD_WORDS))
    units = _dealt_blocks(spark, quotas, shards, seed)
    shape = spark.createDataFrame(
        [(s["no"], s["blocks"], s["rounds"] * s["blocks"] + whole[s["no"]]) for s in sources], "no int, blocks int, last long"
    )
    units = units.join(shape, "no").select(
        "no", "shard", (F.col("unit") % F.col("blocks")).alias("block"), F.floor(F.col("unit") / F.col("blocks")).alias("round"),
        (F.col("unit") == F.col("last")).alias("partial"),
    )
    drawn = placed.select(*DOCUMENT, "words", "no", "slot", "block").where("words > 0").join(units, ["no", "block"])
    cut = drawn.where("partial").select(*DOCUMENT, "words", "no", "slot", "shard", "round")
    cut = cut.groupBy("no").applyInPandas(_fit(room), cut.schema)
    taken = drawn.where("not partial").select(cut.columns).unionByName(cut)
    mix = taken.select(*DOCUMENT, "words", "shard", F.xxhash64("slot", "round").alias("slot"))
    return mix, placed.select(F.col("id").alias(id_col), *DOCUMENT, "words", "source", "source_size", "target")


def _whole_blocks(placed: DataFrame, sources: list[dict]) -> tuple[dict[int, int], dict[int, float]]:
    """For each source, how many leading blocks fit into its last round, and the words then left."""
    rest = placed.sparkSession.createDataFrame([(s["no"], s["rest"]) for s in sources], "no int, rest double")
    blocks = placed.groupBy("no", "block").agg(F.sum("words").alias("words"))
    running = blocks.selectExpr("no", "block", "sum(words) over (partition by no order by block) as words").join(rest, "no")
    ends = running.groupBy("no").agg(
        F.min(F.when(F.col("words") > F.col("rest"), F.col("block"))).alias("whole"),
        F.max(F.when(F.col("words") <= F.col("rest"), F.col("words"))).alias("words"),
    )
    found = {r["no"]: r for r in ends.collect()}
    whole = {s["no"]: int(found[s["no"]]["whole"] or 0) if s["rest"] else 0 for s in sources}
    return whole, {s["no"]: s["rest"] - (found[s["no"]]["words"] or 0) for s in sources}


def taken_words(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """One row per document: ``size``, ``source_size``, ``target`` and the words the mix takes of it."""
    mix, sizes = mix_sources(docs, id_col, **options)
    taken = mix.groupBy(DOCUMENT).agg(F.sum("words").alias("taken"), F.count(F.lit(1)).alias("copies"))
    return sizes.join(taken, DOCUMENT, "left").select(
        id_col, F.col("words").alias("size"), "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), F.coalesce("copies", F.lit(0)).alias("copies"),
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mix as rows of ``docs``, shard by shard in random order; a document taken twice comes twice."""
    mix, _ = mix_sources(docs, id_col, **options)
    # Equal rows are one row here, which each of their picks brings back.
    rows = docs.select(*row_hashes(docs), F.struct("*").alias("row")).dropDuplicates(["hash0", "hash1"])
    picks = mix.select("hash0", "hash1", "shard", "slot")
    return rows.join(picks, ["hash0", "hash1"]).repartition("shard").sortWithinPartitions("shard", "slot").select("row.*")
