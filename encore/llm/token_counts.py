"""Exact token counts of texts and of every prefix, without encoding prefixes again.

The vocabulary is a byte-pair one with word ends.  A sequence of tokens is the
encoding of its text exactly if each neighbouring pair is the encoding of that
pair's text.  So dynamic programming along a word finds, for every prefix, its last
token and its count from the prefixes before (:class:`PrefixCounter`); each step
tries the tokens that end there.  Words are independent of each other: a text's
count is the sum over its words, and a truncated text's count adds one stored
prefix of the word it cuts.

Null texts count as empty and hold no tokens.  Texts are counted whole, however long;
time grows in proportion.  Repeated rows give repeated results, an empty table none.
"""

from __future__ import annotations

import json
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from encore.llm.vocab import byte_characters, share_vocabulary

TOKEN_LIMIT = 2048
# Words, word parts and token pairs a task remembers before it starts afresh.
CACHE_ENTRIES = 1_000_000
# Marks that, behind a letter, are always tokens of their own.
STOPS = ",.;:!?"
# Characters that str.split takes for white space and the vocabulary does not.
NOT_SPACES = "\x1c\x1d\x1e\x1f"


class Remembered(dict):
    """Results of a function by argument, up to a bounded number."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        value = self.function(key)
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        self[key] = value
        return value


def lower(text: str) -> str:
    """Lower case letter by letter; str.lower treats a final capital sigma differently."""
    return "".join(map(str.lower, text)) if "\u03a3" in text else text.lower()


class PrefixCounter:
    """Token counts under a word-end byte-pair vocabulary file's text."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.vocab = frozenset(model["vocab"])
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.rank = {tuple(m): i for i, m in enumerate(merges)}
        # Lengths of the tokens that end in two given characters, longest first.
        self.lengths: dict[str, list[int]] = {}
        for token in sorted(self.vocab, key=len, reverse=True):
            body = token.removesuffix(self.end)
            lengths = self.lengths.setdefault(body[-2:] + token[len(body):], [])
            if len(body) > 1 and len(body) not in lengths:
                lengths.append(len(body))
        specials = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("(" + "|".join(map(regex.escape, specials)) + ")")
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = byte_characters()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.part_counts = Remembered(self.count_part)
        self.word_counts = Remembered(self.count_word)

    def merge(self, symbols: list[str]) -> list[str]:
        """Plain byte-pair merging; used on single tokens and pairs of tokens."""
        while len(symbols) > 1:
            ranks = [self.rank.get(p, len(self.rank)) for p in zip(symbols, symbols[1:])]
            at = min(range(len(ranks)), key=ranks.__getitem__)
            if ranks[at] == len(self.rank):
                break
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def agrees(self, left: str, right: str) -> bool:
        """Whether ``left`` (may be empty) and ``right`` stay apart when encoded together."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= CACHE_ENTRIES:
                self.pairs.clear()
            body = right.removesuffix(self.end)
            symbols = [*left, *body]
            if body != right:
                symbols[-1] += self.end
            known = self.merge(symbols) == ([left, right] if left else [right])
            self.pairs[left, right] = known
        return known

    def last_token(self, text: str, stop: int, tokens: list[str], end: str) -> str:
        """Last token of ``text[:stop]``, whose own prefixes end in ``tokens``."""
        vocab, pairs = self.vocab, self.pairs
        for length in self.lengths.get(text[max(0, stop - 2):stop] + end, ()):
            if length <= stop and (token := text[stop - length:stop] + end) in vocab:
                pair = tokens[stop - length], token
                if pairs[pair] if pair in pairs else self.agrees(*pair):
                    return token
        return text[stop - 1] + end

    def prefixes(self, part: str) -> list[int]:
        """Tokens of ``part[:1]``, ``part[:2]``, ..., each taken as a word of its own."""
        text = "".join(map(self.letters.__getitem__, part.encode()))
        tokens, counts = [""], [0]
        for stop in range(1, len(text) + 1):
            tokens.append(self.last_token(text, stop, tokens, ""))
            counts.append(counts[stop - len(tokens[stop])] + 1)
        out, stop = [], 0
        for char in part:
            stop += len(char.encode())
            last = self.last_token(text, stop, tokens, self.end)
            out.append(counts[stop - len(last) + len(self.end)] + 1)
        return out

    def count_part(self, part: str) -> int:
        """Tokens of one word part, from the last tokens and counts of its prefixes."""
        text = "".join(map(self.letters.__getitem__, part.encode()))
        size = len(text)
        tokens, counts = [""], [0]
        for stop in range(1, size):
            tokens.append(token := self.last_token(text, stop, tokens, ""))
            counts.append(counts[stop - len(token)] + 1)
        last = self.last_token(text, size, tokens, self.end)
        return counts[size - len(last) + len(self.end)] + 1

    def parts(self, word: str) -> Iterator[str | None]:
        """Parts of a word without white space; None stands for a special token."""
        pieces = self.special.split(word) if "<|" in word else [word]
        for i, piece in enumerate(pieces):
            if i % 2:
                yield None
            else:
                yield from self.split.findall(lower(unicodedata.normalize("NFC", piece)))

    def count_word(self, word: str) -> int:
        """Tokens of a run of characters without white space."""
        if word.isalpha() and word.isascii():
            return self.part_counts[word.lower()]
        if word[-1] in STOPS and word[-2:-1].isalpha():
            return self.word_counts[word[:-1]] + 1
        return sum(1 if part is None else self.part_counts[part] for part in self.parts(word))

    def split_words(self, text: str) -> list[str]:
        if any(c in text for c in NOT_SPACES):
            return regex.findall(r"[^\s]+", text)
        return text.split()

    def running(self, text: str) -> tuple[list[str], list[int]]:
        """Words of a text and the exact token count at the end of each."""
        words = self.split_words(text)
        return words, list(accumulate(map(self.word_counts.__getitem__, words)))


@lru_cache(maxsize=1)
def prefix_counter(vocabulary: str) -> PrefixCounter:
    """The counter of a vocabulary, kept with its caches for the life of a worker."""
    return PrefixCounter(vocabulary)


def words_within(running: list[int], budget: int) -> int:
    """How many leading words fit a budget of tokens."""
    return bisect_right(running, budget)


def count_tokens(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id",
                 text_col: str = "text", limit: int = TOKEN_LIMIT,
                 with_prefixes: bool = False) -> DataFrame:
    """Per row: ``id_col, n_bytes, n_tokens, over_limit, words_within_limit``.

    ``words_within_limit`` is how many leading words fit into ``limit`` tokens.  With
    ``with_prefixes``, ``prefix_tokens`` holds the exact count at the end of every word,
    which answers any other budget.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary_path)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(shared.value)
        for batch in batches:
            sizes, totals, within, prefixes = [], [], [], []
            for text in batch.column("text").to_pylist():
                text = text or ""
                _, running = counter.running(text)
                sizes.append(len(text.encode()))
                totals.append(running[-1] if running else 0)
                within.append(words_within(running, limit))
                if with_prefixes:
                    prefixes.append(running)
            columns = {id_col: batch.column("id"), "n_bytes": pa.array(sizes, pa.int64()),
                       "n_tokens": pa.array(totals, pa.int64()),
                       "over_limit": pa.array([n > limit for n in totals], pa.bool_()),
                       "words_within_limit": pa.array(within, pa.int64())}
            if with_prefixes:
                columns["prefix_tokens"] = pa.array(prefixes, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(columns)

    kind = source.schema["id"].dataType.simpleString()
    schema = (f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean, "
              "words_within_limit long") + ", prefix_tokens array<long>" * with_prefixes
    return source.mapInArrow(count, schema)
