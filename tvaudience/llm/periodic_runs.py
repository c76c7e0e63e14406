"""Passages that a text repeats over and over without a break: where they stand, and the text without the repeats.

A run is a stretch of consecutive words in which words ``period`` apart are
equal, at least twice as long as its smallest period, and not extendable at
either end.

Runs are found from squares, a passage followed by itself, by a doubling scheme.
Every completed block of 2^k words, at a multiple of 2^k, has a catcher: it
watches for the same block to come again 2^(k+1)-1 to 2^(k+2)-2 words later.
The first half of any square holds such a block for exactly one k, so no square is
missed.  A caught block is compared on to both sides, which merges overlapping
squares into their run.  Blocks are compared by names given to equal blocks of each
size, so comparing takes steps, not words, and names never collide.  The work
grows with n log n, also for a text of one word repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shortest run that counts, in words.
MIN_WORDS = 12
#: Texts are searched together up to about this many words, which bounds a task's memory beside its longest text.
WORDS_AT_ONCE = 1_000_000
#: Pairs of equal blocks looked at together.
PAIRS_AT_ONCE = 1_000_000

RUNS = "array<struct<start:long,length:long,period:long>>"


def _named(keys: np.ndarray, size: int, at: np.ndarray) -> np.ndarray:
    """For ``size`` places, a number shared by the places ``at`` with equal ``keys``; -1 for all that stand alone."""
    codes, found = pd.factorize(keys)
    repeated = np.bincount(codes, minlength=len(found)) > 1
    names = np.full(size, -1, np.int64)
    names[at] = np.where(repeated[codes], codes, -1)
    return names


def _caught(names: np.ndarray, block: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of completed blocks, and the distances at which they come again."""
    size = len(names) + 1
    known = np.flatnonzero(names >= 0)
    places = np.sort(names[known] * size + known)
    blocks = known[known % block == 0]
    same = names[blocks] * size
    first = np.searchsorted(places, same + blocks + 2 * block - 1)
    count = np.searchsorted(places, same + np.minimum(blocks + 4 * block - 2, size - 1), "right") - first
    blocks, first, count = (x[count > 0] for x in (blocks, first, count))
    step = max(1, PAIRS_AT_ONCE // (2 * block))
    for lo in range(0, len(blocks), step):
        left, of, n = blocks[lo : lo + step], first[lo : lo + step], count[lo : lo + step]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        left = np.repeat(left, n)
        period = places[np.repeat(of, n) + nth] % size - left
        order = np.lexsort((left, period))
        left, period = left[order], period[order]
        # A block whose neighbour before it came again at the same distance lies in the same run.
        new = np.ones(len(left), bool)
        new[1:] = (period[1:] != period[:-1]) | (left[1:] != left[:-1] + block)
        yield left[new], period[new]


def _equal_words(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray, back: bool) -> np.ndarray:
    """How many words are equal from ``left`` and ``right`` on, or before them."""
    size = len(levels[0])
    length = np.zeros(len(left), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        going = np.arange(len(left))
        while len(going):
            shift = -length[going] - (1 << k) if back else length[going]
            a, b = left[going] + shift, right[going] + shift
            inside = (a >= 0) & (b + (1 << k) <= size)
            going, a, b = going[inside], a[inside], b[inside]
            name = levels[k][a]
            going = going[(name >= 0) & (name == levels[k][b])]
            length[going] += 1 << k
    return length


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Start, length and smallest period of every run, by start and period; ``words`` are numbers, equal for equal words."""
    size = len(words)
    levels = [_named(words, size, np.arange(size))]
    found = []
    while (levels[-1] >= 0).any():
        block = 1 << len(levels) - 1
        for left, period in _caught(levels[-1], block):
            before = _equal_words(levels, left, left + period, back=True)
            after = _equal_words(levels, left, left + period, back=False)
            runs = np.stack([left - before, before + after + period, period], 1)
            found.append(runs[runs[:, 1] >= 2 * period])
        names, at = levels[-1], np.arange(max(0, size - 2 * block + 1))
        at = at[(names[at] >= 0) & (names[at + block] >= 0)]
        levels.append(_named(names[at] * size + names[at + block], size, at))
    runs = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 3), np.int64)
    # Multiples of a period give the same stretch once more; the smallest comes first.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[new & (runs[:, 1] >= min_words)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Runs of all texts, their number in each text, and each text without the repeats."""
    split = [(text or b"").split() for text in texts]  # bytes are split at ASCII white space only
    words = np.empty(sum(map(len, split)), object)
    words[:] = [w for own in split for w in own]
    starts = np.cumsum([0, *map(len, split)])
    text_of = np.repeat(np.arange(len(texts)), np.diff(starts))
    codes, known = pd.factorize(words)
    # Words are numbered apart for each text, so that no run reaches from one into the next.
    runs = find_runs(text_of * max(1, len(known)) + codes)
    repeats = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(repeats)[:-1] == 0
    whole = np.add.reduceat(np.append(~kept, False), starts[:-1]) == 0 if len(texts) else []
    rest = [
        b" ".join(own if fine or not own else words[a:b][kept[a:b]].tolist())
        for own, fine, a, b in zip(split, whole, starts[:-1], starts[1:], strict=True)
    ]
    owner = np.searchsorted(starts, runs[:, 0], "right") - 1
    runs[:, 0] -= starts[owner]
    return runs, np.bincount(owner, minlength=len(texts)), rest


def _groups(texts: pa.Array) -> Iterator[list[bytes | None]]:
    """The texts in groups of about ``WORDS_AT_ONCE`` words, a longer text alone."""
    group, size = [], 0
    for text in texts.cast(pa.large_binary()):
        text = text.as_py()
        own = len(text or b"") // 6
        if group and size + own > WORDS_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(text)
        size += own
    if group:
        yield group


def _runs_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        runs, counts, rest = [np.zeros((0, 3), np.int64)], [np.zeros(1, np.int64)], []
        for group in _groups(texts):
            found, n, kept = _search(group)
            runs.append(found)
            counts.append(n)
            rest += kept
        columns = [pa.array(c) for c in np.concatenate(runs).T]
        lists = pa.ListArray.from_arrays(
            pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "period"])
        )
        yield pa.StructArray.from_arrays([lists, pa.array(rest, pa.binary()).cast(pa.string())], ["runs", "rest"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, its ``runs`` by start and period, and ``rest``, the text without the repeats.

    Words are what stands between ASCII white space.  A word goes if it stands in
    any run behind that run's first period; ``rest`` has the words that stay,
    joined by one space.  Null and empty
    texts have no runs and an empty rest.  Repeated rows are searched each; other
    columns are not read.
    """
    search = F.arrow_udf(_runs_of, f"runs {RUNS}, rest string")
    return docs.select(F.col(id_col), search(F.col(text_col)).alias("found")).select(id_col, "found.runs", "found.rest")
