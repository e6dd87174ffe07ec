"""Exact token counts of a byte-level BPE vocabulary at every prefix of a text.

Byte-pair encoding has a property that makes counts a dynamic programme: the
encoding of a prefix is the encoding of a shorter prefix plus one last token,
namely the only token that ends there and may follow the last token before it.
So one pass over a word gives the token count at each of its prefixes, and
questions such as "how many tokens are the first 300 characters" or "how much
text fits 512 tokens" need no new encoding.

The pre-tokeniser cuts texts into words first; the tables of frequent words are
kept in a bounded cache, so a long corpus costs one pass of the cutting pattern.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from zaiko.llm.texts import documents, id_and_body, per_document

# The pre-tokeniser pattern that belongs to byte-level BPE vocabularies of this kind.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
CACHED_WORDS = 600_000
CACHED_PAIRS = 1_000_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file.

    Printable Latin-1 bytes stand for themselves; the others get the code
    points from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Totals(dict):
    """Token counts of whole words, computed at first use; long words are not kept."""

    def __init__(self, table):
        self.table = table

    def __missing__(self, word: str) -> int:
        count = self.table(word.encode("utf-8", "replace"))[-1]
        if len(word) < 40:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = count
        return count


class PrefixCounter:
    """Token counts of texts and of their prefixes, equal to what encoding each would give."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.ids = {bytes(letters[c] for c in token): i for token, i in vocab.items() if all(c in letters for c in token)}
        self.longest = max(map(len, self.ids))
        self.merged: dict[tuple[int, int], int] = {}  # rank of joining two tokens
        self.parts: dict[int, tuple[int, int, int]] = {}  # token: its rank and the two it is made of
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b, whole = vocab[left], vocab[right], vocab[left + right]
            self.merged[a, b] = rank
            self.parts.setdefault(whole, (rank, a, b))
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.cut = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.words = regex.compile(WORDS)
        self.spaces = regex.compile(r"\s*")
        self.edges: tuple[dict, dict] = ({}, {})
        self.follows: dict[int, bool] = {}  # by both tokens in one number
        self.totals = Totals(self.prefix_table)

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one edge while ``token`` is built, each with the rank that ends it."""
        if (known := self.edges[side].get(token)) is None:
            chain, until = [], float("inf")
            at = token
            while True:
                chain.append((at, until))
                if at not in self.parts:
                    break
                until, *halves = self.parts[at]
                at = halves[side]
            known = self.edges[side][token] = chain[::-1]
        return known

    def may_follow(self, left: int, right: int) -> bool:
        """Whether encoding both tokens' bytes together leaves the two as they are.

        Both are built from bytes in the order of ranks; they stay apart unless
        the tokens that face each other at some time join before either goes on.
        """
        if len(self.follows) >= CACHED_PAIRS:
            self.follows.clear()
        ours, theirs, i, j = self.edge(left, 1), self.edge(right, 0), 0, 0
        apart = True
        while apart:
            (a, a_ends), (b, b_ends) = ours[i], theirs[j]
            joins = self.merged.get((a, b))
            # Of equal ranks the leftmost pair joins first: ours before, theirs after the facing pair.
            if joins is not None and joins < a_ends and joins <= b_ends:
                apart = False
            elif a_ends == b_ends == float("inf"):
                break
            elif a_ends <= b_ends:
                i += 1
            else:
                j += 1
        self.follows[left << 32 | right] = apart
        return apart

    def prefix_table(self, word: bytes) -> list[int]:
        """Tokens of word[:i] for every i from 0 to its length."""
        ids, known, judge = self.ids.get, self.follows.get, self.may_follow
        longest, counts, last = self.longest, [0], [-1]
        for end in range(1, len(word) + 1):
            for start in range(end - 1, max(-1, end - longest - 1), -1):
                token = ids(word[start:end])
                if token is None:
                    continue
                before = last[start]
                if start:
                    follows = known(before << 32 | token)
                    if not (judge(before, token) if follows is None else follows):
                        continue
                counts.append(counts[start] + 1)
                last.append(token)
                break
        return counts

    def plain_count(self, text: str) -> int:
        return sum(map(self.totals.__getitem__, self.words.findall(text)))

    def count(self, text: str) -> int:
        """Tokens of the whole text; special tokens' strings in it count as one token each."""
        if self.cut is None or not any(s in text for s in self.special):
            return self.plain_count(text)
        parts = self.cut.split(text)
        return len(parts) - 1 + sum(map(self.plain_count, parts))

    def stops(self, text: str) -> Iterator[tuple[int, int]]:
        """Places where an encoding can be cut whatever follows, each with the tokens before it.

        Those are the start, the ends of special strings and the places where
        white space begins after something else.
        """
        yield 0, 0
        at = total = 0
        blank = True  # whether white space stands before ``at``, or nothing that could be cut off
        for start, end in chain((m.span() for m in self.cut.finditer(text)) if self.cut else (), [(len(text), len(text))]):
            for match in self.words.finditer(text[at:start]):
                word = match[0]
                if not blank and self.spaces.match(word).end():
                    yield at, total
                at, total = at + len(word), total + self.totals[word]
                blank = self.spaces.match(word[-1]).end() > 0
            if end > start:
                at, total, blank = end, total + 1, True
                yield at, total

    def prefix_counts(self, text: str) -> list[int]:
        """Tokens of text[:i] for every number of characters i."""
        places, counts = zip(*self.stops(text), strict=True)
        out = [0]
        for place, before, stop in zip(places, counts, [*places[1:], len(text)], strict=True):
            out += [before + n for n in self.stretch(text[place:stop])[1:]]
        return out

    def stretch(self, text: str) -> list[int]:
        """Tokens of every prefix of the text between two stops, read from its words' tables."""
        if special := self.cut and self.cut.search(text):  # it ends here, and is ordinary text where cut short
            return [*self.stretch(text[: special.end() - 1]), self.plain_count(text[: special.start()]) + 1]
        spaces = self.spaces.match(text).end()  # white space at the end of a prefix is one word
        out, before = [0], 0
        for word in self.words.findall(text):
            table = self.by_letter(word)
            out += [before + n for n in table[1:]]
            before += table[-1]
        return self.by_letter(text[:spaces]) + out[spaces + 1 :]

    def by_letter(self, word: str) -> list[int]:
        """The prefix table of a word by characters instead of bytes."""
        table = self.prefix_table(word.encode("utf-8", "replace"))
        counts = [table[n] for n in accumulate((len(c.encode("utf-8", "replace")) for c in word), initial=0)]
        if word in CONTRACTIONS and len(word) == 3:  # cut after two characters it is no contraction
            counts[2] = self.totals[word[0]] + self.totals[word[1]]
        return counts

    def fits(self, text: str, limit: int) -> int:
        """Characters of the longest prefix with at most ``limit`` tokens."""
        place, before, stop = 0, 0, len(text)
        for at, count in self.stops(text):
            if count > limit:
                stop = at
                break
            place, before = at, count
        return place + max(i for i, n in enumerate(self.stretch(text[place:stop])) if before + n <= limit)

    def count_and_fit(self, text: str, limit: int) -> tuple[int, int]:
        """``count(text)`` and ``fits(text, limit)`` from one cut into words."""
        if any(s in text for s in self.special):
            return self.count(text), self.fits(text, limit)
        words = self.words.findall(text)
        ends = [0, *accumulate(map(self.totals.__getitem__, words))]
        if ends[-1] <= limit:
            return ends[-1], len(text)
        first = bisect_right(ends, limit) - 1  # the word that exceeds the limit
        last = first + 1
        while first and not self.can_cut(words, first):
            first -= 1
        while last < len(words) and not self.can_cut(words, last):
            last += 1
        table = self.stretch("".join(words[first:last]))
        return ends[-1], sum(map(len, words[:first])) + max(i for i, n in enumerate(table) if ends[first] + n <= limit)

    def can_cut(self, words: list[str], i: int) -> bool:
        """Whether white space begins with word i after something else."""
        return self.spaces.match(words[i]).end() > 0 and not self.spaces.match(words[i - 1][-1]).end()


@lru_cache(1)
def shared_counter(path: str) -> PrefixCounter:
    """One counter for all tasks of a worker, so that its words stay known."""
    return PrefixCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit, limit_chars) for each row of ``docs``.

    ``tokenizer`` is the path of a byte-level BPE vocabulary (.json), readable
    on every executor. ``limit_chars`` is the number of characters that can be
    kept with at most ``limit`` tokens. A null or empty text has no tokens;
    repeated rows each get their row.
    """

    def make():
        counter = shared_counter(tokenizer)

        def work(bodies: list[bytes]):
            texts = [body.decode("utf-8", "replace") for body in bodies]
            counts, kept = zip(*(counter.count_and_fit(text, limit) for text in texts), strict=True)
            return [len(b) for b in bodies], counts, [n > limit for n in counts], kept

        return work

    fields = [("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("over_limit", pa.bool_()), ("limit_chars", pa.int64())]
    return per_document(id_and_body(docs, id_col, text_col), make, fields)


def token_counts(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents; the vocabulary defaults to byte_bpe_50k.json in TOKENIZER_DIR."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(documents(spark, tables_dir), path)
