"""SentencePiece encoding and decoding with a prefix table.

Byte-pair encoding merges neighbours in vocabulary order.  Its result can be
found without merging: every prefix of a word has exactly one possible last
token, namely the one that matches there and is compatible with the last token
of the prefix before it.  An automaton finds all vocabulary matches in one
pass, the table of last tokens follows from left to right, and the tokens are
read off backwards.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Encoded words that a worker remembers, and the longest word it remembers.
KNOWN_WORDS, LONGEST_KNOWN = 1 << 19, 64
NEVER = 1 << 62


class PieceCodec:
    """Encodes and decodes with a SentencePiece model of merge type without text normalisation."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        self.begin, self.end, self.unknown = library.bos_id(), library.eos_id(), library.unk_id()
        self.byte_ids, plain = {}, {}
        self.surface: list[bytes] = [b""] * size
        for i in range(size):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.surface[i] = bytes([int(piece[3:5], 16)])
            elif library.is_unknown(i):
                self.surface[i] = " ⁇ ".encode()
            elif not library.is_control(i):
                plain[piece] = i
                self.surface[i] = piece.replace(SPACE, " ").encode()
        #: When a piece comes into being: single characters at once, the others in order of score.
        self.time = {p: -1 if len(p) == 1 else -library.get_score(i) for p, i in plain.items()}
        #: The two pieces that each longer piece is merged from.  Pieces of equal time come about by length.
        self.parts: dict[str, tuple[str, str]] = {}
        self.clash = lru_cache(1 << 20)(self._clash)
        for piece in sorted((p for p in plain if len(p) > 1), key=lambda p: (self.time[p], len(p))):
            for cut in range(1, len(piece)):
                a, b = piece[:cut], piece[cut:]
                if self._is_whole(a) and self._is_whole(b) and not self._clash(a, b, piece):
                    self.parts[piece] = a, b
                    break
        self.ids = {p: i for p, i in plain.items() if self._is_whole(p)}
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            self.matches.add_word(piece, piece)
        self.matches.make_automaton()
        # Tokens never cross from another character to a space mark, nor hold other white space.
        apart = not any(len(p) > 1 and re.search(r"\s", p) for p in plain)
        crossing = any(SPACE in p.lstrip(SPACE) for p in plain)
        words = rf"{SPACE}*[^{SPACE}\s]+|{SPACE}+|\s" if apart else rf"{SPACE}*[^{SPACE}]+|{SPACE}+"
        self.words = re.compile(r"(?s).+" if crossing else words)
        self.known: dict[str, bytes] = {}

    def _is_whole(self, piece: str) -> bool:
        return len(piece) == 1 or piece in self.parts

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """The pieces at one end of ``piece`` while it is merged, latest first, each with the time it is absorbed."""
        found, until = [], NEVER
        while True:
            found.append((piece, until))
            if piece not in self.parts:
                return found
            until, piece = self.time[piece], self.parts[piece][side]

    def _clash(self, a: str, b: str, merged: str | None = None) -> bool:
        """True if merging ``a + b`` from characters would at some time merge across their border.

        The merge to ``merged`` itself doesn't count.  Of equal merges the left one comes first.
        """
        left, right = self._edge(a, 1), self._edge(b, 0)
        for x, x_until in left:
            for y, y_until in right:
                at = self.time.get(x + y)
                if at is not None and at < x_until and at <= y_until and x + y != merged:
                    return True
        return False

    def encode_word(self, word: str) -> bytes:
        """The ids of a word as little-endian 32-bit integers."""
        last: list[str] = [""] * (len(word) + 1)
        done = 0
        for end, piece in self.matches.iter(word):
            end += 1
            if last[end]:
                continue
            while done < end - 1:
                done += 1
                last[done] = last[done] or word[done - 1]
            start = end - len(piece)
            if start == 0 or not self.clash(last[start], piece):
                last[end] = piece
        ids, at = [], len(word)
        while at:
            piece = last[at] or word[at - 1]
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.byte_ids:
                ids += [self.byte_ids[b] for b in reversed(piece.encode("utf-8", "replace"))]
            else:
                ids.append(self.unknown)
            at -= len(piece)
        return np.array(ids[::-1], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text, begin and end included, as little-endian 32-bit integers."""
        known, out = self.known, [np.array([self.begin], "<u4").tobytes()]
        if len(known) > KNOWN_WORDS:
            known.clear()
        marked = (SPACE + text).replace(" ", SPACE) if text else ""
        for word in self.words.findall(marked):
            ids = known.get(word)
            if ids is None:
                ids = self.encode_word(word)
                if len(word) <= LONGEST_KNOWN:
                    known[word] = ids
            out.append(ids)
        out.append(np.array([self.end], "<u4").tobytes())
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of ids given as little-endian 32-bit integers."""
        surface = self.surface
        text = b"".join([surface[i] for i in np.frombuffer(ids, "<u4").tolist()])
        return text.decode("utf-8", "replace").removeprefix(" ")


@lru_cache(2)
def codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes, digests_only: bool = False) -> DataFrame:
    """Every row's ``doc_id``, ``ids`` and ``decoded`` text, or their SHA-256 digests.

    With ``digests_only`` the columns are ``doc_id``, ``n_tokens``,
    ``ids_sha256`` (of the ids as little-endian 32-bit integers) and
    ``decoded_sha256`` (of the decoded text in UTF-8).  A null text counts as
    empty and has the begin and end ids only.  Repeated rows are each encoded;
    other columns are ignored.
    """

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(model)
        for frame in frames:
            out = []
            for text in frame["text"]:
                ids = own.encode(text or "")
                decoded = own.decode(ids)
                out.append(
                    (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
                    if digests_only
                    else (np.frombuffer(ids, "<u4").astype(np.int32), decoded)
                )
            names = ["n_tokens", "ids_sha256", "decoded_sha256"] if digests_only else ["ids", "decoded"]
            yield pd.DataFrame(out, columns=names).assign(doc_id=frame["doc_id"].astype("Int64").to_numpy())

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests_only else "ids array<int>, decoded string"
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(rows, f"doc_id long, {schema}")
    return found.select("doc_id", *[c for c in found.columns if c != "doc_id"])


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_model(), digests_only=True)
