"""Personal data in documents: exact formats first, then candidates judged by boosted trees.

Four kinds have a fixed format: email addresses, IP addresses, payment cards and
phone numbers.  Beside them, generators with high recall propose every span that
looks like an access token or like a number one could call or pay with.
Gradient-boosted trees judge these candidates by their format and by the words
before them.  The trees learn from three quarters of the candidates of all documents,
where those with an exact format or an explicit announcement count as personal; the
threshold is set on the other quarter.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvaudience.llm.rows import text_or_empty
from tvaudience.session import materialize

#: The exact kinds, in the order of the results.
KINDS = ("email", "ip", "card", "phone")
#: A run of local-part characters can only start an address where the run or the search begins, and
#: a run of digits an IP address.  Repeated groups never give back (``++``): Java's matcher would
#: otherwise recurse once per repeat and overflow its stack on a very long run.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain for a pattern to match at all.
_NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+", "secret": None, "number": None}
#: The generators of candidates.
CANDIDATES = {
    "secret": r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{20,}+",
    "number": r"(?<![0-9.])\(?[0-9][0-9\x20().-]{5,}[0-9]",
}
CONTEXT = 16
#: Announcements that make a candidate of the sample count as personal.
_ANNOUNCED = r"(?i)(?:token|secret|password|api.?key|phone|tel|call|iban|account|ssn|card)[^A-Za-z0-9]*$"
#: The precision that the threshold must reach.
PRECISION = 0.95
FEATURES = ["length", "digits", "letters", "upper", "marks", "digit_share", "distinct", "hexadecimal", "quoted", "assigned", "word_before", "digit_before"]


def spans_of(text: Column, kind: str, pattern: str) -> Column:
    """Array of (kind, start, end, hit) for each match from left to right; positions are code points."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # Zipped, since a lambda would evaluate an array from outside once for each hit.  The last gap has no hit.
    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), hits.alias("hit")), lambda pair: pair["hit"].isNotNull())

    def add(done: Column, pair: Column) -> Column:
        hit, start = pair["hit"], done["at"] + pair["gap"]
        end = start + F.length(hit)
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), hit.alias("hit"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    none = F.array().cast("array<struct<kind:string,start:int,end:int,hit:string>>")
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    needed = _NEEDS[kind]
    possible = text.contains(needed) if needed else text.rlike("[0-9]" if kind != "secret" else "[A-Za-z0-9_]{20}")
    return F.when(possible, found).otherwise(none)


def _passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of the others."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def is_exact(span: Column) -> Column:
    """Whether a match of an exact kind's pattern is one: parts to 255, 16-19 digits with a check digit, 8-15 digits."""
    digits = F.regexp_replace(span["hit"], "[^0-9]", "")
    small = F.forall(F.split(span["hit"], r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(r"^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (
        F.when(span["kind"] == "ip", small)
        .when(span["kind"] == "card", F.length(digits).between(16, 19) & F.when(F.length(digits).between(16, 19), _passes_luhn(digits)))
        .when(span["kind"] == "phone", F.length(digits).between(8, 15))
        .otherwise(F.lit(True))
    )


def found_spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, base, candidates)``: exact spans, and candidates that overlap none of them, with their context."""
    text = F.col("text")
    exact = [F.filter(spans_of(text, kind, PATTERNS[kind]), is_exact) for kind in KINDS]
    open_ = [spans_of(text, kind, pattern) for kind, pattern in CANDIDATES.items()]
    found = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    found = found.select("id", "text", F.concat(*exact).alias("base"), F.concat(*open_).alias("open"))
    overlaps = lambda span: F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
    first = lambda span: F.greatest(span["start"] - CONTEXT, F.lit(0))
    with_context = lambda span: F.struct(
        span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"), span["hit"].alias("hit"),
        F.substring(F.col("text"), first(span) + 1, span["start"] - first(span)).alias("before"), overlaps(span).alias("known"),
    )
    return found.select("id", "base", F.transform("open", with_context).alias("candidates"))


def candidate_features(candidates: DataFrame) -> DataFrame:
    """``candidates`` (hit, before) with a vector of format and context features."""
    hit, before = F.col("hit"), F.col("before")
    left = lambda pattern: F.length(F.regexp_replace(hit, pattern, ""))
    shown = candidates.withColumns({
        "length": F.length(hit), "digits": left("[^0-9]"), "letters": left("[^A-Za-z]"), "upper": left("[^A-Z]"), "marks": left("[A-Za-z0-9]"),
        "digit_share": left("[^0-9]") / F.length(hit), "distinct": F.size(F.array_distinct(F.split(hit, ""))),
        "hexadecimal": hit.rlike("^[0-9a-fA-F]+$").cast("int"), "quoted": before.rlike("[\"'`]$").cast("int"),
        "assigned": before.rlike("[=:]\\s*[\"'`]?$").cast("int"), "word_before": before.rlike("[A-Za-z]{2,}[^A-Za-z0-9]*$").cast("int"),
        "digit_before": before.rlike("[0-9][^A-Za-z0-9]*$").cast("int"),
    })
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(shown)


def _judge(found: DataFrame, id_col: str = "id"):
    """The trees and their threshold, or None where there is one sort of candidate only."""
    candidates = found.select(id_col, F.explode("candidates").alias("c")).select(id_col, "c.*")
    personal = (F.col("known") | F.col("before").rlike(_ANNOUNCED)).cast("double")
    seen = candidate_features(candidates.withColumn("label", personal)).select("label", "features", (F.xxhash64(id_col, "start") % 4 == 0).alias("apart"))
    seen = materialize(found.sparkSession, seen, "personal_data_candidates")
    if seen.where("not apart").select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(maxIter=8, maxDepth=4, seed=5).fit(seen.where("not apart"))
    scored = trees.transform(seen.where("apart")).select("label", F.round(vector_to_array("probability")[1], 2).alias("score"))
    steps = {r["score"]: (r["good"], r["n"]) for r in scored.groupBy("score").agg(F.sum("label").alias("good"), F.count(F.lit(1)).alias("n")).collect()}
    threshold, good, total = 1.01, 0.0, 0
    for score in sorted(steps, reverse=True):
        good, total = good + steps[score][0], total + steps[score][1]
        if good >= PRECISION * total:
            threshold = score
    return trees, threshold


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: counts of the exact kinds, and ``base`` and ``added`` spans.

    Both are arrays of (kind, start, end), in code points, ``end`` exclusive.
    ``added`` holds the candidates that the trees accept, without those that
    overlap an exact span; candidates of two generators may overlap each other.
    Null texts are empty.  A repeated id shares the added spans of all its rows.
    """
    found = materialize(docs.sparkSession, found_spans(docs, id_col, text_col), "personal_data_spans")
    judge = _judge(found)
    short = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    rows = found.select("id", F.transform("base", short).alias("base"), *map(_count, KINDS))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    if judge is None:
        return rows.withColumn("added", none).withColumnRenamed("id", id_col)
    trees, threshold = judge
    open_ = found.select("id", F.explode("candidates").alias("c")).select("id", "c.*").where("not known")
    accepted = trees.transform(candidate_features(open_)).where(F.round(vector_to_array("probability")[1], 2) >= threshold)
    added = accepted.groupBy("id").agg(F.array_sort(F.collect_set(F.struct("kind", "start", "end"))).alias("added"))
    return rows.join(added, "id", "left").withColumn("added", F.coalesce("added", none)).withColumnRenamed("id", id_col)


def span_digest(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``personal_data`` with its spans as text: ``base_sha256`` of the exact ones, and ``spans`` with all."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = personal_data(docs, id_col, text_col)
    return found.select(id_col, *(f"n_{k}" for k in KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed(F.concat("base", "added")).alias("spans"))


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text)`` with every exact and added span replaced by its kind in brackets."""
    found = personal_data(docs, id_col, text_col).select(F.col(id_col).alias("id"), F.concat("base", "added").alias("spans"))
    spans = F.array_sort("spans", lambda a, b: F.coalesce(F.nullif(a["start"] - b["start"], F.lit(0)), b["end"] - a["end"]))
    step = lambda done, s: F.when(s["start"] < done["at"], done).otherwise(
        F.struct(s["end"].alias("at"), F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"]), F.lit("["), s["kind"], F.lit("]")).alias("out"))
    )
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda done: F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, F.length("text")))
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    return texts.join(found, "id").select(F.col("id").alias(id_col), F.aggregate(spans, start, step, rest).alias("text"))
