"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that is not already a single space, so that plain text is hardly touched.
WIDE_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_or_empty(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def single_spaced(text_col: str) -> Column:
    """The text (null: empty) with each run of white space as one space."""
    return F.regexp_replace(text_or_empty(text_col), WIDE_SPACE, " ")


def one_spaced(text_col: str) -> Column:
    """The text as in ``single_spaced``, without spaces at the ends."""
    return F.trim(single_spaced(text_col))


def word_count(spaced: Column) -> Column:
    """Number of words of a text from ``one_spaced``."""
    spaces = F.octet_length(spaced) - F.octet_length(F.replace(spaced, F.lit(" "), F.lit("")))
    return F.when(spaced == "", F.lit(0)).otherwise(spaces + 1).cast("long")


def row_hashes(docs: DataFrame) -> list[Column]:
    """Two 64-bit hashes of a whole row, ``hash0`` and ``hash1``; columns with maps, which have no order, are left out."""
    fields = [f for f in docs.schema.fields if not any(t in f.dataType.simpleString() for t in ("map<", "variant"))]
    columns = [F.col("`" + f.name.replace("`", "``") + "`") for f in fields]
    # Hashing skips nulls, so where they stand is hashed as well.
    values = [part for c in columns for part in (c.isNull(), c)]
    return [F.xxhash64(F.lit(i), *values).alias(f"hash{i}") for i in range(2)]


def keep_rows(docs: DataFrame, wanted: DataFrame, *key: Column) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is a row of ``wanted``, one row for each key.

    The columns of ``docs`` come back unchanged whatever their names, because
    they travel as one struct beside the join key.  The key is a struct as well,
    so that a null equals a null and one shuffle serves both steps.
    """
    names = [f"part{i}" for i in range(len(key))]
    rows = docs.select(F.struct(*(k.alias(n) for k, n in zip(key, names, strict=True))).alias("key"), F.struct("*").alias("row"))
    wanted = wanted.toDF(*names).select(F.struct(*names).alias("key"))
    return rows.join(wanted, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
