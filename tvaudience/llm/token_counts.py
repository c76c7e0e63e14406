"""Token counts of whole texts under a unigram tokenizer.

A unigram tokenizer cuts each pre-token into the pieces whose probabilities have
the largest product.  The best score up to some byte depends only on the bytes
before it, so pre-tokens with a common beginning share it.  The distinct
pre-tokens of a batch are put into a trie, the forward score of each trie node is
computed once from the nodes above it, and the number of tokens is kept at the
nodes where pre-tokens end.  A document's count is the sum over its pre-tokens.

The vocabulary is a public rank file: one piece per line, base64 and its rank.
Ranks follow frequency, so a piece's probability is taken from Zipf's law.
"""

from __future__ import annotations

import base64
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's texts are split into pre-tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Trie nodes after which a task starts a new trie; bounds its memory.
_NODES = 600_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The pieces of a rank file; every single byte must be among them."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    if missing := [b for b in range(256) if bytes([b]) not in ranks]:
        raise ValueError(f"{path} lacks {len(missing)} single bytes")
    return ranks


def piece_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log probability of each piece by Zipf's law over the ranks."""
    total = math.log(sum(1 / (r + 1) for r in ranks.values()))
    return {piece: -math.log(r + 1) - total for piece, r in ranks.items()}


def suffix_table(scores: dict[bytes, float]) -> dict[bytes, float | None]:
    """The pieces and all their endings; an ending that is no piece has None."""
    table: dict[bytes, float | None] = {}
    for piece in scores:
        for start in range(1, len(piece)):
            table.setdefault(piece[start:], None)
    return table | scores


class Trie:
    """Forward scores and token counts by prefix, grown as pre-tokens come in."""

    def __init__(self, endings: dict[bytes, float | None]):
        self.endings = endings
        self.clear()

    def clear(self) -> None:
        self.children: dict[int, int] = {}  # by parent node and byte
        self.score = [0.0]
        self.tokens = [0]

    def count(self, word: bytes) -> int:
        """The number of tokens of ``word``; equal scores go to fewer tokens."""
        children, score, tokens, endings = self.children, self.score, self.tokens, self.endings
        node, path = 0, [0]
        for end, byte in enumerate(word, 1):
            after = children.get(node << 8 | byte)
            if after is None:
                best, fewest = -math.inf, 0
                for start in range(end - 1, -1, -1):
                    piece = word[start:end]
                    if piece not in endings:
                        break
                    own = endings[piece]
                    if own is not None:
                        at = path[start]
                        new = score[at] + own
                        if new > best or (new == best and tokens[at] + 1 < fewest):
                            best, fewest = new, tokens[at] + 1
                after = children[node << 8 | byte] = len(score)
                score.append(best)
                tokens.append(fewest)
            node = after
            path.append(node)
        return tokens[node]


def _parts(text: str) -> list[str]:
    """The text cut before each single space that stands between other characters.

    A pre-token never reaches over such a place, so parts can be split one by one
    and remembered.  A text with white space beside a space stays whole.
    """
    if _WIDE_SPACE.search(text):
        return [text]
    first, *rest = text.split(" ")
    return [first, *(" " + part for part in rest)]


#: Parts whose counts a task remembers: how many, and how long at most.  A text that stays whole is never kept.
_PARTS, _REMEMBERED = 500_000, 60
_WIDE_SPACE = re.compile(r"^\s| \s|\s | $")


def token_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_tokens`` and ``n_pretokens``.

    ``vocabulary`` is the path of a rank file that the driver reads.  Null and
    empty texts have no tokens.  Repeated rows are counted each; other columns
    are not read.
    """
    table = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    @F.pandas_udf("n_tokens long, n_pretokens long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        split = regex.compile(SPLIT).findall
        trie, known = Trie(suffix_table(piece_scores(table.value))), {}
        for texts in batches:
            found = np.zeros((len(texts), 2), np.int64)
            for row, text in enumerate(texts):
                tokens = pretokens = 0
                for part, times in Counter(_parts(text or "")).items():
                    counts = known.get(part)
                    if counts is None:
                        words = split(part)
                        counts = sum(trie.count(w.encode("utf-8", "surrogatepass")) for w in words), len(words)
                        if len(part) <= _REMEMBERED:
                            if len(known) >= _PARTS:
                                known.clear()
                            known[part] = counts
                    tokens += times * counts[0]
                    pretokens += times * counts[1]
                found[row] = tokens, pretokens
                if len(trie.score) > _NODES:
                    known.clear()
                    trie.clear()
            yield pd.DataFrame(found, columns=["n_tokens", "n_pretokens"])

    return docs.select(F.col(id_col), count(F.col(text_col)).alias("counts")).select(id_col, "counts.*")
