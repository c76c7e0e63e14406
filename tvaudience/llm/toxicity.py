"""Toxicity scores for texts whose offensive words may be disguised.

Writers hide words with look-alike characters (``1d10t``), with spacing
(``i d i o t``) and with repeated letters (``idiooot``).  Such tokens are
treated as the output of a noisy channel: a lattice holds every letter that each
character may stand for, and the Viterbi algorithm picks the path that a
character model of the whole corpus finds most likely.  A word of letters alone
counts as it stands, and without its doubled letters if that is likelier.  Tokens
of look-alikes alone (``4$$``) are spelled out first.  The restored words and their beginnings
are the features of a logistic regression learned from labelled documents.
"""

from __future__ import annotations

import functools
import math
import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvaudience.session import materialize

#: Letters that a character may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i",
}
LOOK_ALIKE_COST = 1.0
REPEAT_COST = 0.5
JOIN_COST = 1.0
#: Labelled documents that the classifier is fitted on, and toxic ones that a feature must occur in.
TRAINING_ROWS = 12_000
SEEN_TOXIC = 2
#: Log odds from which a feature has a weight: below, toxic and clean documents hold it about as often.
TELLING = 1.0
PREFIXES = (3, 4, 5, 6)
EMPTY_WEIGHT = 0.1
REJECT_FROM = 0.7

_LETTERS = 27  # 0 for the end of a word, 1 to 26 for a to z
_WORD = re.compile(r"[^\W\d_]+")
_DOUBLED = re.compile(r"(.)\1")
_SPACED = re.compile(r"(?<!\S)(?:[^\s][ \t]){2,}[^\s](?!\S)")
_EDGES = ".,;:!?*%&#\"'()[]{}<>|/\\~^=-_"
_CACHED_TOKENS = 300_000


def _letter_classes() -> np.ndarray:
    """The letter number of each code point below U+0250, accents folded; 0 for the rest."""
    classes = np.zeros(0x251, np.uint16)
    for point in range(0x250):
        base = unicodedata.normalize("NFKD", chr(point).lower())[:1]
        if "a" <= base <= "z":
            classes[point] = ord(base) - 96
    return classes


def character_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each three letters follow each other, over all of ``docs``; shape 27 x 27 x 27."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classes, total = _letter_classes(), np.zeros(_LETTERS**3, np.int64)
        for batch in batches:
            for text in batch["text"]:
                points = np.frombuffer(f"  {text or ''} ".encode("utf-32-le", "surrogatepass"), "<u4")
                for start in range(0, len(points) - 2, 1 << 20):
                    of = classes[np.minimum(points[start : start + (1 << 20) + 2], 0x250)]
                    total += np.bincount((of[:-2] * _LETTERS + of[1:-1]).astype(np.int32) * _LETTERS + of[2:], minlength=_LETTERS**3)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"letters": seen, "n": total[seen]})

    counts = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "letters int, n long")
    table = np.zeros(_LETTERS**3, np.int64)
    for row in counts.groupBy("letters").agg(F.sum("n").alias("n")).collect():  # at most 27^3 rows
        table[row["letters"]] = row["n"]
    return table.reshape((_LETTERS,) * 3)


def character_costs(counts: np.ndarray) -> list[float]:
    """Negative log probability of a letter after two others, smoothed by shorter contexts."""
    one = (counts.sum((0, 1)) + 1.0) / (counts.sum() + _LETTERS)
    two = (counts.sum(0) + 10 * one) / (counts.sum((0, 2))[:, None] + 10)
    three = (counts + 10 * two[None]) / (counts.sum(2)[:, :, None] + 10)
    return (-np.log(three)).ravel().tolist()


@functools.lru_cache(4096)
def _readings(char: str, spelled: bool) -> tuple[tuple[str, int, float], ...]:
    """What a character may stand for: text, letter number (-1: none) and cost."""
    base = unicodedata.normalize("NFKD", char)[:1]
    if "a" <= base <= "z":
        return ((char, ord(base) - 96, 0.0),)
    if char.isalpha():
        return ((char, 0, 0.0),)
    letters = tuple((c, ord(c) - 96, LOOK_ALIKE_COST) for c in LOOK_ALIKES.get(char, ""))
    if spelled:
        return letters or (("", -1, JOIN_COST),)
    return (*letters, (" ", 0, 0.0)) if char.isdigit() else (*letters, (" ", 0, 0.0), ("", -1, JOIN_COST))


def decode(token: str, costs: list[float], spelled: bool = False) -> str:
    """The most likely plain reading of a disguised token; may hold spaces.

    With ``spelled``, each look-alike stands for a letter of its own.
    """
    paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}  # cost, and the letters from last to first
    last = ""
    for char in token:
        options = _readings(char, spelled)
        if char == last and not spelled:
            options = (*options, ("", -1, REPEAT_COST))
        last = char
        if len(paths) == len(options) == 1 and options[0][1] >= 0 and options[0][0] != " ":
            # Nothing to choose: what all further paths share need not be priced.
            letter, to, _ = options[0]
            [((_, b), (cost, text))] = paths.items()
            paths = {(b, to): (cost, (text, letter))}
            continue
        onward: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (cost, text) in paths.items():
            for letter, to, price in options:
                if to < 0:
                    state, new = (a, b), cost + price
                elif letter == " " and b == 0:
                    state, new = (a, b), cost
                else:
                    state, new = (b, to), cost + price + costs[(a * _LETTERS + b) * _LETTERS + to]
                if state not in onward or new < onward[state][0]:
                    onward[state] = (new, (text, letter) if letter else text)
        paths = onward
    ends = ((cost + costs[(a * _LETTERS + b) * _LETTERS], text) for (a, b), (cost, text) in paths.items())
    text, letters = min(ends, key=lambda end: end[0])[1], []
    while text:
        text, letter = text
        letters.append(letter)
    return "".join(reversed(letters)).strip()


def token_words(token: str, costs: list[float]) -> list[str]:
    """The restored lower-case words of one token."""
    token = token.lower().strip(_EDGES)
    if token.isalpha():
        return list(dict.fromkeys([token, *_WORD.findall(decode(token, costs))])) if _DOUBLED.search(token) else [token]
    if not any(c.isalpha() for c in token):
        if not any(c in LOOK_ALIKES for c in token) or any(c.isdigit() and c not in LOOK_ALIKES for c in token):
            return []
        token = decode(token, costs, spelled=True)
        return token_words(token, costs) if token.isalpha() else _WORD.findall(decode(token, costs))
    return _WORD.findall(decode(token, costs))


def restored_words(text: str | None, costs: list[float]) -> set[str]:
    """The distinct restored words of a text."""
    text = text or ""
    words = {w for token in set(text.split()) for w in token_words(token, costs)}
    for run in _SPACED.finditer(text):
        words.update(_WORD.findall(decode(run.group().lower(), costs)))
    return words


def word_features(word: str) -> list[str]:
    """A word's features: itself, and its first letters."""
    return [word + "$", *(word[:n] for n in PREFIXES if len(word) >= n)]


def _training_sample(docs: DataFrame, labels: DataFrame, rows: int, costs: list[float]) -> DataFrame:
    """Distinct features of at most ``rows`` labelled documents, chosen by a hash of their ids."""
    known = labels.where("toxic is not null").groupBy("id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(rows)

    @F.pandas_udf("array<string>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted({f for w in restored_words(t, costs) for f in word_features(w)}))

    return docs.join(F.broadcast(chosen), "id").select("id", "toxic", features("text").alias("features"))


def fit_weights(rows: list[np.ndarray], sizes: np.ndarray, toxic: np.ndarray, odds: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression over the features ``rows`` of each document, by gradient steps with momentum.

    A feature enters with the square of ``odds``, its log odds in toxic documents, so
    the less it tells the less it counts, however many of its kind there are; ``sizes``
    has the number of all features of each document, by whose root they are scaled.
    Toxic documents are rare, so each weighs the square root of their odds more.
    A text without any feature counts as a clean example of weight ``EMPTY_WEIGHT``.
    """
    on, of = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    x = odds[on] ** 2 / np.sqrt(sizes)[of]
    w, b, vw, vb = np.zeros(len(odds)), math.log((toxic.mean() + 1e-3) / (1 - toxic.mean() + 1e-3)), 0.0, 0.0
    weight = np.where(toxic == 1, math.sqrt((1 - toxic.mean()) / toxic.mean()), 1.0)
    weight /= weight.sum()
    for _ in range(steps):
        off = 1 / (1 + np.exp(-np.clip(np.bincount(of, x * w[on], len(rows)) + b, -30, 30))) - toxic
        off *= weight
        vw = 0.9 * vw - 2 * (np.bincount(on, x * off[of], len(odds)) + 1e-5 * w)
        vb = 0.9 * vb - 2 * (off.sum() + EMPTY_WEIGHT / (1 + math.exp(-b)))
        w, b = w + vw, b + vb
    return w * odds**2, float(b)


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = TRAINING_ROWS) -> dict:
    """The model: character costs from all of ``docs``, weights from those with a label in ``labels``.

    ``labels`` holds the id and ``toxic`` (1 or 0) of the documents to learn from; null labels are left out.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    costs = character_costs(character_counts(texts))
    known = labels.select(F.col(id_col).alias("id"), "toxic")
    sample = materialize(docs.sparkSession, _training_sample(texts, known, rows, costs), "toxicity_sample")
    toxic, total = (int(v or 0) for v in sample.agg(F.sum("toxic"), F.count(F.lit(1))).first())
    if not 0 < toxic < total:
        return {"costs": costs, "weights": {}, "base": math.log((toxic + 0.5) / (total - toxic + 0.5))}
    tally = sample.select("toxic", F.explode("features").alias("f")).groupBy("f").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n"))
    odds = F.log((F.col("bad") + 0.1) / (toxic + 0.2)) - F.log((F.col("n") - F.col("bad") + 0.1) / (total - toxic + 0.2))
    # At most the features of the training rows, whatever the size of the corpus.
    used = tally.where(F.col("bad") >= SEEN_TOXIC).select("f", odds.alias("odds")).orderBy("f").toPandas()
    number = {f: i for i, f in enumerate(used["f"])}
    odds = used["odds"].to_numpy(float)
    telling, rows, sizes, marks = np.abs(odds) >= TELLING, [], [], []
    for row in sample.orderBy("id").select("toxic", "features").toLocalIterator():
        known = np.array([number[f] for f in row["features"] if f in number], int)
        rows.append(known[telling[known]])
        sizes.append(max(1, len(known)))
        marks.append(row["toxic"])
    w, b = fit_weights(rows, np.array(sizes, float), np.array(marks, float), odds)
    return {"costs": costs, "weights": dict(zip(number, w.tolist(), strict=True)), "base": b}


class _Remembered(dict):
    """Results of ``find`` by argument; all are forgotten when there are too many."""

    def __init__(self, find: Callable[[str], tuple[int, ...]]) -> None:
        super().__init__()
        self.find = find

    def __missing__(self, key: str) -> tuple[int, ...]:
        if len(self) >= _CACHED_TOKENS:
            self.clear()
        found = self[key] = self.find(key)
        return found


def text_scorer(model: dict) -> Callable[[str | None], float]:
    """A function from a text to its score; it remembers the features of recent tokens."""
    costs, base, values = model["costs"], model["base"], list(model["weights"].values())
    number = {feature: i for i, feature in enumerate(model["weights"])}

    def of_words(words: list[str]) -> tuple[int, ...]:
        """The numbers of the words' features.

        Documents with a longer beginning or the whole word have each shorter beginning
        too.  So where one has no weight, the longer ones have none either.
        """
        on = []
        for word in words:
            for n in PREFIXES:
                if len(word) < n:
                    on.append(number.get(word + "$"))
                    break
                start = number.get(word[:n])
                if start is None:
                    break
                on.append(start)
            else:
                on.append(number.get(word + "$"))
        return tuple(i for i in on if i is not None)

    # Tokens that differ in case or in the marks around them are restored once.
    of_plain = _Remembered(lambda token: of_words(token_words(token, costs)))
    of_token = _Remembered(lambda token: of_plain[token.lower().strip(_EDGES)])

    def score(text: str | None) -> float:
        text = text or ""
        found = set().union(*map(of_token.__getitem__, set(text.split())))
        for run in _SPACED.finditer(text):
            found.update(of_words(_WORD.findall(decode(run.group().lower(), costs))))
        total = base + math.fsum(map(values.__getitem__, found)) / math.sqrt(max(1, len(found)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))

    return score


def score_column(model: dict, text: Column) -> Column:
    """The score of each text under ``model``."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = text_scorer(model)
        for texts in batches:
            yield texts.map(score, na_action=None).astype(float)

    return scores(text)


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = TRAINING_ROWS) -> DataFrame:
    """One row per document: its id, ``score`` (0 to 1) and ``predicted`` (1 from ``REJECT_FROM`` upwards).

    Null and empty texts get the score of a text without any known feature.
    Without toxic or without clean labels every text gets the labels' base rate.
    """
    model = learn(docs, labels, id_col, text_col, rows)
    scored = docs.select(F.col(id_col), score_column(model, F.col(text_col)).alias("score"))
    return scored.select(id_col, "score", (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that score ``REJECT_FROM`` or more; all others stay as they are."""
    return docs.where(score_column(learn(docs, labels, id_col, text_col), F.col(text_col)) < REJECT_FROM)
