"""Conversations with text, images, audio and documents as training text with a loss mask.

A turn holds typed parts.  A visitor takes them one by one and flattens them into
one text: text parts are escaped, each attachment leaves a placeholder such as
``<|image_2|>`` and is recorded with its reference and the number of tokens
that take the placeholder's place.  The template then marks the turn::

    <|turn|>assistant<|says|>It shows two boats.<|end|>

The model learns from what assistants say, the closing mark left out.
Control strings inside roles and texts, those of other common templates included,
are escaped by a word joiner behind their first character; one that has some
already gets one more, so reading takes exactly one away and every text comes back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int"

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: Speakers whose texts are learned.
LEARNED = ("assistant",)

_JOINER = "\u2060"
#: Behind ``<`` or ``[``, what makes a control string: any ``<|name|>``, sentence marks and instruction marks.
#: None has another ``<`` or ``[`` inside, so escaping one never changes how another reads.
_CONTROL = r"\|[A-Za-z_]+[0-9]*\|>|/?s>|/?INST\]|/?SYS>"
_PLAIN = rf"([<\[])({_JOINER}*)(?={_CONTROL})"
_ESCAPED = rf"([<\[])({_JOINER}*){_JOINER}(?={_CONTROL})"


def escaped(text: Column) -> Column:
    """The text without any control string, to be read back by ``unescaped``."""
    return F.regexp_replace(text, _PLAIN, f"$1$2{_JOINER}")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2")


class PartVisitor:
    """What each kind of part becomes: its text, or the number of tokens that stand for it.

    Derive from it to count by another model's rules, or to add a kind: a method of
    the kind's name takes the part and returns its number of tokens.
    """

    #: Pixels of an image patch, patches merged into one token, audio tokens a second, tokens a page.
    patch, merged, audio_rate, page_tokens = 14, 4, 12.5, 1024
    attachments = ("image", "audio", "document")

    def text(self, part: Column) -> Column:
        return escaped(F.coalesce(part.text, F.lit("")))

    def image(self, part: Column) -> Column:
        side = lambda pixels: F.ceil(F.coalesce(pixels, F.lit(0)) / self.patch)
        return F.ceil(side(part.width) * side(part.height) / self.merged)

    def audio(self, part: Column) -> Column:
        return F.ceil(F.coalesce(part.seconds, F.lit(0.0)) * self.audio_rate)

    def document(self, part: Column) -> Column:
        return F.coalesce(part.pages, F.lit(0)) * self.page_tokens

    def tokens(self, part: Column) -> Column:
        counts = F.lit(0).cast("long")
        for kind in self.attachments:
            counts = F.when(part.kind == kind, getattr(self, kind)(part).cast("long")).otherwise(counts)
        return counts


def format_turns(turns: DataFrame, id_col: str = "conv_id", visitor: PartVisitor = PartVisitor()) -> DataFrame:
    """One row per turn: its ``formatted`` text, the part of it that is learned, and its attachments.

    ``turns`` has ``turn``, ``role`` and either ``parts`` (an array of structs with the
    fields of ``PART``, in order) or ``text``.  A conversation is its turns' texts one
    after the other by ``turn``.  Result: the id, ``turn``, ``formatted``, ``loss_start`` and
    ``loss_length`` in characters of ``formatted`` (length 0: nothing is learned), and
    ``attachments`` with ``placeholder``, ``kind``, ``ref`` and ``tokens``.

    Null texts, roles and parts are empty; a part of another kind is read as text.
    Repeated turns are formatted each; an empty table gives an empty table; other
    columns are not read.
    """
    if "parts" in turns.columns:
        parts = F.coalesce(F.col("parts"), F.array())
        rows = turns.select(F.col(id_col).alias("conv"), "turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts"))
        is_file = lambda part: F.coalesce(part.kind.isin(*visitor.attachments), F.lit(False))
        files = F.filter("parts", is_file)
        number = lambda i: F.size(F.filter(F.slice("parts", F.lit(1), i + 1), is_file)).cast("string")
        mark = lambda part, n: F.concat(F.lit("<|"), part.kind, F.lit("_"), n, F.lit("|>"))
        said = F.transform("parts", lambda part, i: F.when(is_file(part), mark(part, number(i))).otherwise(visitor.text(part)))
        recorded = F.transform(files, lambda part, i: F.struct(
            mark(part, (i + 1).cast("string")).alias("placeholder"), part.kind.alias("kind"), part.ref.alias("ref"),
            visitor.tokens(part).alias("tokens"),
        ))
        rows = rows.select("conv", "turn", "role", F.array_join(said, "").alias("said"), recorded.alias("attachments"))
    else:
        none = F.expr("cast(array() as array<struct<placeholder:string,kind:string,ref:string,tokens:long>>)")
        said = escaped(F.coalesce("text", F.lit("")))
        rows = turns.select(F.col(id_col).alias("conv"), "turn", F.coalesce("role", F.lit("")).alias("role"), said.alias("said"), none.alias("attachments"))
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(SAYS))
    learned = F.when(F.col("role").isin(*LEARNED), F.length("said")).otherwise(0)
    return rows.select(
        F.col("conv").alias(id_col), "turn", F.concat(head, F.col("said"), F.lit(END)).alias("formatted"),
        F.length(head).alias("loss_start"), learned.alias("loss_length"), "attachments",
    )


def read_turns(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The turns of ``format_turns`` read back from their formatted texts.

    The id, ``turn``, ``role``, ``text`` (attachments as their placeholders) and
    ``learned``, the text under the loss mask (null if there is none).
    """
    body = F.substring("formatted", len(TURN) + 1, F.length("formatted") - len(TURN + END))
    parts = F.split(body, r"<\|says\|>", 2)
    learned = F.when(F.col("loss_length") > 0, F.substring("formatted", F.col("loss_start") + 1, F.col("loss_length")))
    return formatted.select(
        id_col, "turn", unescaped(parts[0]).alias("role"), unescaped(parts[1]).alias("text"), unescaped(learned).alias("learned")
    )
