"""Counting tokens with finite-state transducers compiled from a tokenizer.

Two deterministic transducers replace the tokenizer.  The first reads the
characters' kinds and marks where words start.  It has few states, so a text is
cut into chunks that are read side by side: each chunk gives a map from the
state it is entered in to the state it is left in, and a parallel prefix scan
composes these maps to the state that every chunk is really entered in.

The second reads a word's bytes, and each of its transitions carries the number
of tokens by which the word read so far grows or shrinks.  Its states come into
being when a text first leads to them.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
#: The split pattern that the first transducer stands for.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CONTRACTIONS = {"'s": 2, "'t": 2, "'m": 2, "'d": 2, "'re": 3, "'ve": 3, "'ll": 3}
#: Tokens that are too many for a training sequence.
LIMIT = 2048
#: Characters read together, and of a chunk.
READ, CHUNK = 1 << 21, 64
#: Words and states that a worker remembers, and the longest word it remembers.
KNOWN_WORDS, KNOWN_STATES, LONGEST_KNOWN = 1 << 19, 1 << 18, 64

#: Cased letters that the library lower-cases and Python's tables don't hold yet.
NEWER = re.compile("[\u1C89\uA7CB-\uA7DC\U00010D50-\U00010D65\U00016EA0-\U00016EB8]")

# Kinds of characters; a quote that begins a contraction of two or three characters is a kind of its own.
SPACE, LETTER, NUMBER, OTHER, QUOTE_2, QUOTE_3, UNSEEN = range(7)
# States between characters: a word has ended, it is one of letters or of other signs, or one or two more characters belong to it.
ENDED, IN_LETTERS, IN_OTHERS, ONE_MORE, TWO_MORE = range(5)
#: The next state, by state and kind.
NEXT = np.array([
    [ENDED, IN_LETTERS, ENDED, IN_OTHERS, ONE_MORE, TWO_MORE],
    [ENDED, IN_LETTERS, ENDED, IN_OTHERS, ONE_MORE, TWO_MORE],
    [ENDED, IN_LETTERS, ENDED, IN_OTHERS, IN_OTHERS, IN_OTHERS],
    [ENDED] * 6,
    [ONE_MORE] * 6,
], np.uint8)
#: Whether a word starts, by state and kind.
STARTS = np.array([[0, 1, 1, 1, 1, 1], [0, 0, 1, 1, 1, 1], [0, 1, 1, 0, 0, 0], [0] * 6, [0] * 6], bool)


def entered_in(kinds: np.ndarray) -> np.ndarray:
    """The state in which each chunk, a row of ``kinds``, is entered."""
    states = len(NEXT)
    flat = NEXT.ravel()
    maps = np.tile(np.arange(states, dtype=np.uint8), (len(kinds), 1))
    for column in kinds.T:
        maps = flat[maps * np.uint8(6) + column[:, None]]
    step = 1
    while step < len(maps):
        # Each map after the one that ends where it begins; together they reach twice as far back.
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step], axis=1)
        step *= 2
    return np.r_[np.uint8(ENDED), maps[:-1, ENDED]]


def word_starts(kinds: np.ndarray) -> np.ndarray:
    """Whether a word starts at each character."""
    rows = np.full(-(-len(kinds) // CHUNK) * CHUNK, SPACE, np.uint8)
    rows[: len(kinds)] = kinds
    rows = rows.reshape(-1, CHUNK)
    state, starts = entered_in(rows), np.empty(rows.shape, bool)
    for i in range(CHUNK):
        at = state * np.uint8(6) + rows[:, i]
        starts[:, i], state = STARTS.ravel()[at], NEXT.ravel()[at]
    return starts.ravel()[: len(kinds)]


class State:
    """What the bytes of a word read so far mean for its further tokens.

    ``open`` has, for each earlier place from which a token may still reach
    further, the bytes since then, the last token before it, and by how many
    tokens the word was shorter there.
    """

    __slots__ = ("moves", "open")

    def __init__(self, open_: tuple[tuple[str, str, int], ...]):
        self.open = open_
        self.moves: dict[int, tuple[State, int]] = {}


class WordTransducer(dict):
    """The number of tokens of each word, by byte-pair merges; words are counted when first asked for.

    Bytes are written as characters 0 to 255, and a word's last byte as one
    from 256 on, as tokens at the end of a word are distinct.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str):
        super().__init__()
        byte_of = {c: b for b, c in enumerate(byte_letters())}

        def plain(token: str) -> str:
            body = token.removesuffix(suffix)
            read = [byte_of[c] for c in body]
            return "".join(map(chr, read[:-1])) + chr(read[-1] + 256 * (body != token))

        self.rank = {(plain(a), plain(b)): i for i, (a, b) in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in self.rank}
        self.tokens = {plain(t) for t in vocabulary}
        if len(self.parts) < len(merges) or not self.tokens >= {chr(i) for i in range(512)}:
            raise ValueError("each token must come from one merge, and each byte must be a token")
        self.heads = {t[:i] for t in self.tokens for i in range(1, len(t))}
        self.fits = lru_cache(1 << 20)(self._fits)
        self._forget()

    def _forget(self) -> None:
        self.start = State((("", "", 0),))
        self.states = {self.start.open: self.start}

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The pieces at one end of a token while it is merged, each with the rank of the merge that absorbs it."""
        found, until = [], float("inf")
        while True:
            found.append((token, until))
            if token not in self.parts:
                return found
            pair = self.parts[token]
            until, token = self.rank[pair], pair[side]

    def _fits(self, before: str, token: str) -> bool:
        """Whether the tokens stay apart when their bytes stand side by side; of equal merges the left one comes first."""
        for left, left_until in self._edge(before, 1):
            for right, right_until in self._edge(token, 0):
                at = self.rank.get((left, right))
                if at is not None and at < left_until and at <= right_until:
                    return False
        return True

    def _move(self, state: State, byte: int) -> tuple[State, int]:
        """The transition for one more byte: the state it leads to, and the tokens it adds."""
        grown = [(since + chr(byte), last, more) for since, last, more in state.open]
        # Exactly one token can end here.
        token, added = next((t, more + 1) for t, last, more in grown if t in self.tokens and (not last or self.fits(last, t)))
        open_ = (("", token, 0), *((t, last, more - added) for t, last, more in grown if t in self.heads))
        if len(self.states) >= KNOWN_STATES:
            self._forget()
        return self.states.setdefault(open_, State(open_)), added

    def __missing__(self, word: str) -> int:
        state, count = self.start, 0
        body = word.encode()
        last = len(body) - 1
        for i, byte in enumerate(body):
            if i == last:
                byte += 256
            move = state.moves.get(byte)
            if move is None:
                move = state.moves[byte] = self._move(state, byte)
            state, added = move
            count += added
        if len(word) <= LONGEST_KNOWN:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = count
        return count


def byte_letters() -> str:
    """The letters that stand for the bytes 0 to 255 in vocabularies: printable ones for themselves, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return "".join(chr(b if b in printable else next(spare)) for b in range(256))


class TokenCounter:
    """Counts tokens as the tokenizer of a JSON file does, without special tokens at the ends."""

    def __init__(self, model: str):
        about = json.loads(model)
        self.library = Tokenizer.from_str(model)
        if PATTERN not in json.dumps(about["pre_tokenizer"]).replace("\\\\", "\\"):
            raise ValueError("the tokenizer splits words by another pattern")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in about["model"]["merges"]]
        self.words = WordTransducer(about["model"]["vocab"], merges, about["model"]["end_of_word_suffix"])
        #: Special strings inside a text are one token each.
        self.special = re.compile("|".join(re.escape(t["content"]) for t in about["added_tokens"]) or r"(?!)")
        self.kinds = np.full(0x110000, UNSEEN, np.uint8)

    def _kind(self, sign: str) -> int:
        """The kind of a character, as the library's pattern sees it."""
        split = lambda text: len(self.library.pre_tokenizer.pre_tokenize_str(text))
        return {1: LETTER, 2: SPACE}.get(split(f"a{sign}a"), OTHER if split(f"!{sign}") == 1 else NUMBER)

    def _kinds_of(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kinds = self.kinds[codes]
        if (kinds == UNSEEN).any():
            for code in np.unique(codes[kinds == UNSEEN]).tolist():
                self.kinds[code] = self._kind(chr(code))
            kinds = self.kinds[codes]
        quotes = np.flatnonzero(codes == ord("'")).tolist()
        for at in quotes:
            size = CONTRACTIONS.get(text[at : at + 2]) or CONTRACTIONS.get(text[at : at + 3])
            if size:
                kinds[at] = QUOTE_2 if size == 2 else QUOTE_3
        return kinds

    def normal(self, text: str) -> str:
        """The text in composed form and lower case, a character at a time (so a sigma never becomes a final one)."""
        if text.isascii():
            return text.lower()
        if NEWER.search(text):
            return self.library.normalizer.normalize_str(text)
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _slices(self, text: str) -> Iterator[str]:
        """The text in slices of about ``READ`` characters that end at a space."""
        at = 0
        while len(text) - at > READ:
            end = text.rfind(" ", at, at + READ) + 1 or text.find(" ", at + READ) + 1 or len(text)
            yield text[at:end]
            at = end
        yield text[at:]

    def _read(self, parts: list[str]) -> np.ndarray:
        """The tokens of each part."""
        text = "\n".join(parts) + "\n"
        kinds = self._kinds_of(text)
        starts = word_starts(kinds)
        edges = np.flatnonzero(starts | (kinds == SPACE))
        first = np.flatnonzero(starts[edges[:-1]])
        begin, end = edges[first], edges[first + 1]
        counts = [self.words[text[a:b]] for a, b in zip(begin.tolist(), end.tolist())]
        upto = np.r_[0, np.cumsum(counts, dtype=np.int64)]
        ends = np.cumsum([len(p) + 1 for p in parts])
        return np.diff(upto[np.searchsorted(begin, ends)], prepend=0)

    def count(self, texts: list[str | None]) -> np.ndarray:
        """The number of tokens of each text; a null text has none."""
        totals = np.zeros(len(texts), np.int64)
        parts, owners, held = [], [], 0
        for i, text in enumerate(texts):
            pieces = self.special.split(text or "")
            totals[i] += len(pieces) - 1
            for piece in pieces:
                for part in self._slices(self.normal(piece)):
                    parts.append(part)
                    owners.append(i)
                    held += len(part)
                    if held >= READ:
                        np.add.at(totals, owners, self._read(parts))
                        parts, owners, held = [], [], 0
        if parts:
            np.add.at(totals, owners, self._read(parts))
        return totals


@lru_cache(2)
def counter(model: str) -> TokenCounter:
    return TokenCounter(model)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def token_count(text: Column, tokenizer: str) -> Column:
    """The number of tokens of ``text`` by the tokenizer whose JSON is given."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = counter(tokenizer)
        for texts in batches:
            yield pd.Series(own.count(texts.tolist()))

    return F.pandas_udf(run, "long")(text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """Size and token count of every row's text.

    Returns ``doc_id``, ``n_bytes`` (in UTF-8), ``n_tokens`` and ``over_limit``,
    whether there are more than ``limit`` tokens.  A null text counts as empty
    and has no tokens.  Repeated rows are each counted; other columns are
    ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, tokenizer).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number of tokens of every document, and which are too long for a training sequence."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_tokenizer())
