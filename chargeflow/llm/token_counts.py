"""Token counts that follow edits without encoding the whole text again.

A text is cut into leaves of some hundred characters, only before a space that follows a
letter. The tokenizer's split pattern never joins characters over such a place,
so the leaves' counts add up to the text's. A segment tree holds lengths and counts. An
edit finds its leaves by the lengths, encodes them anew, with a neighbour where the edit
spoiled the cut between them, and updates the sums above.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from chargeflow._shipping import ship_by_value

ship_by_value(__name__)

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANKS = "byte_bpe_50k.tiktoken"
LEAF_CHARACTERS = 400
CUT = re.compile(r"[^\W\d_](?= )")
TREE = "struct<lengths:array<int>,counts:array<int>>"
EDITED = f"n_tokens long, encoded_characters long, tree {TREE}"


@cache
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def read_ranks(path: str | None = None) -> bytes:
    """The merge ranks in a file; by default those in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


def leaves(text: str) -> list[str]:
    out, start = [], 0
    while start < len(text):
        cut = CUT.search(text, start + LEAF_CHARACTERS - 1)
        end = cut.end() if cut else len(text)
        out.append(text[start:end])
        start = end
    return out


class SumTree:
    """Sums over pairs of leaves, up to the total at place 1."""

    def __init__(self, values: list[int]):
        self.n = 1 << max(len(values) - 1, 0).bit_length()
        self.sums = [0] * self.n + values + [0] * (self.n - len(values))
        for i in range(self.n - 1, 0, -1):
            self.sums[i] = self.sums[2 * i] + self.sums[2 * i + 1]

    def set(self, leaf: int, value: int) -> None:
        i = leaf + self.n
        change = value - self.sums[i]
        while i:
            self.sums[i] += change
            i //= 2

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds a place, and how far into it the place is."""
        i = 1
        while i < self.n:
            i *= 2
            if place >= self.sums[i]:
                place -= self.sums[i]
                i += 1
        return i - self.n, place


class CountedText:
    """A text with the token counts of its leaves."""

    def __init__(self, text: str, lengths: list[int], counts: list[int]):
        self.parts, start = [], 0
        for n in lengths:
            self.parts.append(text[start:start + n])
            start += n
        self.parts = self.parts or [""]
        self.lengths, self.counts = SumTree(list(lengths) or [0]), SumTree(list(counts) or [0])
        self.encoded = 0

    def edit(self, start: int, end: int, new: str, count) -> None:
        """Replace [start, end) and count the tokens of the leaves it touches."""
        last = len(self.parts) - 1
        (first, ahead), (final, behind) = self.lengths.find(start), self.lengths.find(max(end - 1, start))
        if first > last:  # the text's end
            first, ahead = last, len(self.parts[last])
        final, behind = (last, len(self.parts[last])) if final > last else (final, behind + (end > start))
        text = self.parts[first][:ahead] + new + self.parts[final][behind:]
        while first and text and not text.startswith(" "):
            first -= 1
            text = self.parts[first] + text
        while final < last and text and not text[-1].isalpha():
            final += 1
            text += self.parts[final]
        for i in range(first, final + 1):
            self.parts[i] = text if i == first else ""
            self.lengths.set(i, len(self.parts[i]))
            self.counts.set(i, count(text) if i == first else 0)
        self.encoded += len(text)


def token_tree(text: Column, ranks: bytes) -> Column:
    """Lengths and token counts of a text's leaves; null and empty texts have none."""
    @F.pandas_udf("lengths array<int>, counts array<int>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        encoding, out = _encoding(ranks), []
        for text in texts:
            parts = leaves(text or "")
            out.append(([len(p) for p in parts], [len(encoding.encode_ordinary(p)) for p in parts]))
        return pd.DataFrame(out, columns=["lengths", "counts"])

    return counted(text)


def count_after_edits(text: Column, tree: Column, edits: Column, ranks: bytes) -> Column:
    """Struct of n_tokens after the edits, encoded_characters, and the tree of the new text.

    `edits` is an array of (start, end, text), places being code points of the old text.
    Edits apply from the last to the first; one that overlaps a later edit is left out, and
    places beyond the text mean its end. Null edits change nothing.
    """
    @F.pandas_udf(EDITED)
    def recounted(texts: pd.Series, trees: pd.DataFrame, edits: pd.Series) -> pd.DataFrame:
        encoding, out = _encoding(ranks), []
        for text, lengths, counts, changes in zip(texts, trees["lengths"], trees["counts"], edits):
            text = text or ""
            state, free = CountedText(text, lengths, counts), len(text)
            for change in sorted(changes if changes is not None else [], key=lambda e: (e["start"], e["end"]), reverse=True):
                start, end = min(change["start"], len(text)), min(change["end"], len(text))
                if start <= end <= free:
                    state.edit(start, end, change["text"] or "", lambda t: len(encoding.encode_ordinary(t)))
                    free = start
            kept = [i for i, part in enumerate(state.parts) if part]
            new = {"lengths": [len(state.parts[i]) for i in kept], "counts": [state.counts.sums[state.counts.n + i] for i in kept]}
            out.append((state.counts.sums[1], state.encoded, new))
        return pd.DataFrame(out, columns=["n_tokens", "encoded_characters", "tree"])

    return recounted(text, tree, edits)
