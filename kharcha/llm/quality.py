"""Text quality by ordinal regression on graded ratings.

Grades are ordered: 0 for toxic, 1 for poor and 2 for good text.  All grades
share one weight per hashed word or trait of a text; ordered thresholds on the
weighted sum give the probability of each grade or a better one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kharcha.llm.language import held_out

TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Weights, and the most rated documents that they are learned from.
WIDTH, SAMPLE = 1 << 20, 12000
#: Steps of the fit, their size, and how strongly weights are drawn to zero.
STEPS, RATE, DRAW = 300, 0.05, 1e-3
#: A trait of fewer rated texts has no weight.
LEAST_TEXTS = 3
GRADES = 3
#: Words whose weights a worker remembers.
KNOWN = 1 << 20


def traits(text: str) -> set[str]:
    """The words and signs of a text, how often a word repeats the one before, and the share of capitals."""
    words = TOKEN.findall(text)
    again = sum(map(str.__eq__, words, words[1:]))
    capitals = sum(map(str.isupper, words)) * 8 // max(len(words), 1)
    return set(map(str.lower, words)) | {f" again {(32 * again // max(len(words), 1)).bit_length()}", f" capitals {capitals}"}


def place(trait: str) -> int:
    return xxhash.xxh32_intdigest(trait.encode("utf-8", "replace")) % WIDTH


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class OrdinalModel:
    """Cumulative-link regression: P(grade >= k) = sigmoid(weights of the traits - threshold k)."""

    def __init__(self, places: list[np.ndarray], grades: np.ndarray):
        self.weights = np.zeros(WIDTH, np.float32)
        self.limits = np.array([-1.0, 1.0])
        if len(grades):
            self.fit(places, grades)

    def fit(self, places: list[np.ndarray], grades: np.ndarray) -> None:
        """Maximise the likelihood by proximal steps, which leave most weights at exactly zero."""
        row = np.repeat(np.arange(len(places)), [len(p) for p in places])
        used, column, texts = np.unique(np.concatenate(places), return_inverse=True, return_counts=True)
        common = texts >= LEAST_TEXTS
        row, column = row[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
        used = used[common]
        weight = np.zeros(len(used))
        # Each grade weighs the same, however many texts have it.
        share = 1 / np.maximum(np.bincount(grades, minlength=GRADES), 1)[grades]
        share /= share.sum()
        # A threshold is the one before plus a positive step, so they stay in order.
        first, step = self.limits[0], np.log(self.limits[1] - self.limits[0])
        mean, spread = np.zeros(len(used) + 2), np.zeros(len(used) + 2)
        reached = np.stack([grades >= 1, grades >= 2], axis=1)
        for turn in range(1, STEPS + 1):
            limits = np.array([first, first + np.exp(step)])
            score = np.bincount(row, weight[column], len(grades))
            tail = sigmoid(score[:, None] - limits)
            low, high = np.c_[np.ones(len(grades)), tail], np.c_[tail, np.zeros(len(grades))]
            at = np.arange(len(grades)), grades
            chance = np.maximum(low[at] - high[at], 1e-9)
            bend = tail * (1 - tail)
            # How the log-likelihood of each text changes with each of its two tails' scores.
            rise = np.where(reached & (grades[:, None] == [1, 2]), bend, 0) - np.where(~reached & (grades[:, None] == [0, 1]), bend, 0)
            rise *= (share / chance)[:, None]
            slope = np.r_[
                -np.bincount(column, rise.sum(axis=1)[row], len(used)), rise.sum(), rise[:, 1].sum() * np.exp(step),
            ]
            mean = 0.9 * mean + 0.1 * slope
            spread = 0.99 * spread + 0.01 * slope**2
            size = RATE / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-8)
            move = size * mean / (1 - 0.9**turn)
            weight = weight - move[:-2]
            weight = np.sign(weight) * np.maximum(np.abs(weight) - DRAW * size[:-2], 0)
            first, step = first - move[-2], step - move[-1]
        self.weights[used] = weight
        self.limits = np.array([first, first + np.exp(step)])

    def predict(self, texts: pd.Series, known: dict[str, float]) -> pd.DataFrame:
        """The probability of at least grade 1 and of grade 2 for each text."""
        scores = []
        for text in texts:
            total = 0.0
            for trait in traits(text or ""):
                weight = known.get(trait)
                if weight is None:
                    weight = known[trait] = float(self.weights[place(trait)])
                total += weight
            scores.append(total)
            if len(known) > KNOWN:
                known.clear()
        tail = sigmoid(np.array(scores).reshape(-1, 1) - self.limits)
        return pd.DataFrame({"p_poor": tail[:, 0], "p_good": tail[:, 1]})


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> OrdinalModel:
    """Learn from at most ``sample`` rated documents, chosen by a hash of ``doc_id``, none of them held out.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (0 or 1); rows with a null don't count.
    """
    grade = F.when(F.col("toxic") > 0, 0).when(F.col("quality") > 0, 2).otherwise(1)
    rated = (
        labels.where("doc_id is not null and quality is not null and toxic is not null")
        .where(~held_out(F.col("doc_id")))
        .select("doc_id", grade.alias("grade"), F.xxhash64(F.lit("rated"), "doc_id").alias("order"))
        .orderBy("order", "doc_id", "grade")
        .limit(sample)
    )

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            places = [np.unique([place(t) for t in traits(text or "")]).astype(np.int32).tobytes() for text in frame["text"]]
            yield pd.DataFrame({"order": frame["order"], "grade": frame["grade"], "places": places})

    # Copies of a doc_id are few, and the limit keeps what comes to one place in bounds.
    rows = (
        docs.select("doc_id", F.col("text").cast("string").alias("text"))
        .join(F.broadcast(rated), "doc_id")
        .mapInPandas(read, "order long, grade int, places binary")
        .orderBy("order", "grade", "places")
        .limit(sample)
        .toPandas()
    )
    return OrdinalModel([np.frombuffer(p, np.int32) for p in rows["places"]], rows["grade"].to_numpy(np.int64))


def graded(model: OrdinalModel, text: Column) -> Column:
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, float] = {}
        for batch in batches:
            yield model.predict(batch, known)

    return F.pandas_udf(predict, "p_poor double, p_good double")(text)


def grade_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Every row's expected grade and whether to keep it.

    Returns ``doc_id``, ``held_out``, ``expected_grade`` (0 to 2),
    ``p_not_toxic`` and ``p_good`` (the probabilities of at least grade 1 and 2)
    and ``keep``: whether ``p_good`` is at least ``least``.

    Null and empty texts are graded by having no words; without any rating all
    texts get the same grade.  Repeated rows are each returned; other columns
    are ignored.
    """
    found = docs.select("doc_id", graded(fit(docs, labels), F.col("text").cast("string")).alias("p"))
    return found.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        (F.col("p.p_poor") + F.col("p.p_good")).alias("expected_grade"),
        F.col("p.p_poor").alias("p_not_toxic"),
        "p.p_good",
        (F.col("p.p_good") >= least).alias("keep"),
    )


def document_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The expected quality grade of every document, learned from the rated ones."""
    return grade_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
