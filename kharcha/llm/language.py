"""Language identification with string kernels.

Two pieces of text are as alike as the character n-grams of several lengths
that occur in both.  The kernel is approximated with landmark pieces (Nyström),
one ridge regression per language separates it from the rest, and a text's
language is the one with the highest mean output over its pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kharcha.llm.components import stored

#: Lengths of the n-grams, in bytes of lower-cased UTF-8.
GRAMS = (2, 3, 4)
#: Bytes of a piece, and pieces scored in one matrix product.
PIECE, BATCH = 2048, 256
#: N-grams are told apart by so many bits of a hash.
HASH_BITS = 18
#: Labelled documents per language that the classifier learns from, and those that serve as landmarks.
SAMPLE, LANDMARKS = 400, 48
RIDGE = 1e-3
UNKNOWN = "und"


def gram_codes(data: np.ndarray, n: int) -> np.ndarray:
    """A code below ``2 ** HASH_BITS`` for the n-gram that starts at each byte."""
    code = np.full(len(data) - n + 1, n, np.uint32)
    for i in range(n):
        code = (code << np.uint32(8)) + code * np.uint32(5) + data[i : len(data) - n + 1 + i]
    return (code * np.uint32(2654435769)) >> np.uint32(32 - HASH_BITS)


def presence(data: np.ndarray, columns: np.ndarray, width: int) -> np.ndarray:
    """For each piece of ``data``, which columns its n-grams belong to.

    ``columns`` gives the column of a code; the last column, ``width``, is for all other codes.
    """
    pieces = -(-len(data) // PIECE)
    flags = np.zeros((pieces, width + 1), np.uint8)
    flat, row = flags.reshape(-1), np.repeat(np.arange(pieces) * (width + 1), PIECE)
    for n in GRAMS:
        if len(data) >= n:
            codes = columns[gram_codes(data, n)]
            flat[row[: len(codes)] + codes] = 1
    return flags[:, :width]


def as_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)


class LanguageModel:
    """One-versus-rest kernel ridge regression over landmark pieces."""

    def __init__(self, texts: list[str], langs: list[str]):
        self.langs = sorted(set(langs))
        pieces = [as_bytes(t)[:PIECE] for t in texts]
        seen: dict[str, int] = {}
        marks = []
        for i, lang in enumerate(langs):
            seen[lang] = seen.get(lang, 0) + 1
            if seen[lang] <= LANDMARKS:
                marks.append(i)
        codes = [np.unique(np.concatenate([gram_codes(p, n) for n in GRAMS if len(p) >= n] or [np.zeros(0, np.uint32)])) for p in pieces]
        known = np.unique(np.concatenate([codes[i] for i in marks] or [np.zeros(0, np.uint32)]))
        self.width = len(known)
        self.columns = np.full(1 << HASH_BITS, self.width, np.int32)
        self.columns[known] = np.arange(self.width)
        if not self.width:
            return
        found = np.concatenate([self.unit(presence(np.pad(p, (0, max(0, 1 - len(p)))), self.columns, self.width)[:1]) for p in pieces])
        landmarks = found[marks]
        # Nyström: features whose products equal the kernel on the landmarks.
        value, vector = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
        good = value > 1e-8 * value.max()
        root = vector[:, good] / np.sqrt(value[good])
        feature = np.c_[(found @ landmarks.T) @ root, np.ones(len(found))]
        wanted = np.where(np.array(langs)[:, None] == np.array(self.langs), 1.0, -1.0)
        # Each language and the rest weigh the same.
        share = (np.array([(np.array(langs) == x).mean() for x in self.langs])).clip(1e-9, 1)
        answers = []
        for c in range(len(self.langs)):
            w = np.where(wanted[:, c] > 0, 0.5 / share[c], 0.5 / max(1 - share[c], 1e-9))[:, None] / len(found)
            answers.append(np.linalg.solve(feature.T @ (w * feature) + RIDGE * np.eye(feature.shape[1]), feature.T @ (w[:, 0] * wanted[:, c])))
        answer = np.stack(answers, axis=1)
        self.weights = (landmarks.T @ (root @ answer[:-1])).astype(np.float32)
        self.base = answer[-1].astype(np.float32)

    @staticmethod
    def unit(flags: np.ndarray) -> np.ndarray:
        return flags.astype(np.float32) / np.sqrt(np.maximum(flags.sum(axis=1, dtype=np.int64), 1))[:, None].astype(np.float32)

    def outputs(self, texts: list[str]) -> np.ndarray:
        """The mean output over its pieces for each text and language."""
        total, pieces = np.zeros((len(texts), len(self.langs))), np.zeros(len(texts))
        held: list[np.ndarray] = []
        owner: list[int] = []

        def flush() -> None:
            flags = presence(np.concatenate(held), self.columns, self.width)
            np.add.at(total, owner, self.unit(flags) @ self.weights + self.base)
            np.add.at(pieces, owner, 1)
            held.clear()
            owner.clear()

        for i, text in enumerate(texts):
            data = as_bytes(text)
            for at in range(0, len(data), PIECE * BATCH):
                part = data[at : at + PIECE * BATCH]
                count = -(-len(part) // PIECE)
                held.append(np.pad(part, (0, count * PIECE - len(part))))
                owner += [i] * count
                if len(owner) >= BATCH:
                    flush()
        if owner:
            flush()
        return total / np.maximum(pieces, 1)[:, None]

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """The language of each text and a score from 0 to 1."""
        readable = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if readable and self.width:
            out = self.outputs([texts.iloc[i] for i in readable])
            best = out.argmax(axis=1)
            lang[readable] = np.array(self.langs, object)[best]
            score[readable] = ((out[np.arange(len(best)), best] + 1) / 2).clip(0, 1)
        return pd.DataFrame({"lang": lang, "score": score})


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that the classifier doesn't learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from at most ``sample`` documents of each language, chosen by a hash of ``doc_id``.

    Only ``text`` and non-null ``lang`` of documents that aren't held out are
    used, and of a long text one piece.  Repeated rows count once.
    """
    order = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "doc_id"), 1)
    labelled = docs.where(F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & ~held_out(F.col("doc_id")))
    # Hashes spread evenly, so twice the sample lies below a bound known from the number of a language's documents, and
    # only those are ranked.  One row for each language is broadcast; the model holds as many.
    totals = labelled.groupBy(F.col("lang").alias("_lang")).agg(F.approx_count_distinct("doc_id").alias("_docs"))
    low = order / F.lit(2.0**63) * F.col("_docs") < 2 * sample + 50
    likely = labelled.join(F.broadcast(totals), F.col("lang") == F.col("_lang")).where(low)
    # Documents are chosen by their narrow columns; text is read for the chosen ones only.
    chosen = stored(
        likely.select("doc_id", "lang", order.alias("_order"))
        .distinct()
        .withColumn("_rank", F.row_number().over(Window.partitionBy("lang").orderBy("_order", "doc_id")))
        .where(F.col("_rank") <= sample)
        .select("doc_id", "lang", "_order"),
        "chosen",
    )
    length = F.length("text")
    start = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(length - PIECE, F.lit(1)))
    rows = (
        docs.where(F.col("text").rlike(r"\p{L}"))
        .select("doc_id", "lang", F.substring(F.col("text"), start.cast("int"), F.lit(PIECE)).alias("piece"))
        .join(chosen, ["doc_id", "lang"])
        .groupBy("lang", "_order", "doc_id")
        .agg(F.min("piece").alias("piece"))
        .toPandas()
        .sort_values(["lang", "_order", "piece"])
    )
    return LanguageModel(rows["piece"].tolist(), rows["lang"].tolist())


def predicted(model: LanguageModel, text: Column) -> Column:
    """A column with ``lang`` and ``score`` of a text."""

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield model.predict(batch)

    return F.pandas_udf(predict, "lang string, score double")(text)


def identify(docs: DataFrame) -> DataFrame:
    """The language of every row: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.

    ``lang_pred`` is one of the values of ``lang`` that occur among the rows
    learned from, or ``und`` (score 0) if the text is null or has no letter, or
    if there was nothing to learn from.  Ties go to the first language by name.
    Repeated rows are each returned; a null ``doc_id`` isn't held out.  Other
    columns are ignored.
    """
    found = docs.select("doc_id", predicted(fit(docs), F.col("text").cast("string")).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def with_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose language could be told, with all their columns."""
    whole = docs.select(F.struct("*").alias("_row"))
    found = predicted(fit(docs), F.col("_row.text").cast("string"))
    return whole.where(found["lang"] != UNKNOWN).select("_row.*")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return identify(spark.read.parquet(f"{sf_dir}/documents.parquet"))
