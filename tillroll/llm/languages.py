"""Language identification by sparse logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Hashed features: n-grams of one to three characters.
FEATURES = 1 << 15
#: Distinct texts of each language that the classifier is fitted to, about.
SAMPLE = 500
UNKNOWN = "und"
#: Which of all characters are letters; any other character separates words.
LETTERS = np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_counts(text: str) -> np.ndarray | None:
    """Occurrences of each hashed n-gram in the whole text; None if it has no letter."""
    code = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    letter = LETTERS[code]
    if not letter.any():
        return None
    code = np.where(letter, code, np.uint32(32))
    code = code[np.append(True, letter[1:] | letter[:-1])]  # one space for each gap
    counts = np.zeros(FEATURES, dtype=np.int64)
    value = np.zeros(len(code), dtype=np.uint32)
    for n in range(1, 4):
        value = value[: len(code) - n + 1] * np.uint32(0x01000193) + code[n - 1 :] * np.uint32(0x9E3779B1)
        hashed = value ^ (value >> np.uint32(15))
        counts += np.bincount(hashed * np.uint32(0x85EBCA6B) >> np.uint32(17), minlength=FEATURES)
    return counts


class LanguageModel(NamedTuple):
    """What prediction needs: languages, inverse document frequencies, weights of each
    language with the bias last, the temperature that calibrates probabilities, and what
    the evidence for each language must reach (see ``usual_evidence``)."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float
    usual: np.ndarray | None = None

    def weigh(self, counts: np.ndarray) -> np.ndarray:
        return self.weights[:, :-1] @ tf_idf(counts, self.idf) + self.weights[:, -1]

    def score(self, text: str | None) -> tuple[str, float]:
        counts = ngram_counts(text) if text else None
        if counts is None or not self.languages:
            return UNKNOWN, 0.0
        chance = softmax(self.weigh(counts), self.temperature)
        best = int(np.argmax(chance))
        return self.languages[best], float(chance[best])

    def knows(self, text: str | None) -> bool:
        """Whether a text has a letter and enough speaks for its likeliest language."""
        counts = ngram_counts(text) if text else None
        if counts is None or self.usual is None:
            return counts is not None
        found = self.weigh(counts) * word_share(counts, len(text))
        best = int(np.argmax(found))
        middle, doubt = self.usual[best]
        return bool(found[best] >= middle / 2 - doubt / len(text) ** 0.5)


def word_share(counts: np.ndarray, size: int) -> float:
    """About which share of a text's characters belongs to words."""
    return float(counts.sum() / (3 * size))


def softmax(scores: np.ndarray, temperature: float = 1.0) -> np.ndarray:
    x = np.exp((scores - scores.max(axis=-1, keepdims=True)) / temperature)
    return x / x.sum(axis=-1, keepdims=True)


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Logarithmic term frequencies times idf, as a vector of length 1."""
    vector = np.log1p(counts.astype(np.float32)) * idf
    return vector / max(float(np.linalg.norm(vector)), 1e-12)


def fit_ftrl(examples: list[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int = 6, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Multinomial logistic regression by follow-the-regularised-leader with an elastic net.

    examples: indexes and values of the features, and the class. Weights stay exactly zero
    until their summed gradients exceed l1.
    """
    z = np.zeros((classes, FEATURES + 1))
    n = np.zeros_like(z)
    weigh = lambda z, n: np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at, value, label = examples[i]
            w = weigh(z[:, at], n[:, at])
            error = softmax(w @ value)
            error[label] -= 1
            gradient = error[:, None] * value
            squares = n[:, at] + gradient**2
            z[:, at] += gradient - (np.sqrt(squares) - np.sqrt(n[:, at])) / alpha * w
            n[:, at] = squares
    return weigh(z, n)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which held-back examples are most likely."""
    choices = np.geomspace(0.05, 5, 60)
    loss = [-np.log(softmax(scores, t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def usual_evidence(evidence: np.ndarray, sizes: np.ndarray, labels: np.ndarray, languages: int) -> np.ndarray:
    """Per language the median of held-back texts' evidence, and their doubt.

    Evidence is what speaks for a language before calibration, times the share of words.
    Probabilities cannot tell noise from text: they share out certainty among the known
    languages. A text of n characters is taken for noise if its evidence is below half of
    the median less doubt / sqrt(n), as the mean of few words strays further. The doubt is
    twice the least under which every held-back text of any language stays.
    """
    middle = np.array([np.median(evidence[labels == label]) if (labels == label).any() else 0.0 for label in range(languages)])
    doubt = 2 * max(0.0, float(((middle[labels] / 2 - evidence) * np.sqrt(sizes)).max(initial=0.0)))
    return np.column_stack([middle, np.full(languages, doubt)])


def train_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Learn to tell the languages of labelled texts; rows without text or label are ignored.

    Document frequencies cover all rows. The classifier is fitted to about sample distinct
    texts of each language, chosen by a hash of the text, four fifths of them for the
    weights and one fifth for the temperature and the usual evidence.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter("text is not null and lang is not null")

    def documents_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(FEATURES + 1, dtype=np.int64)
        for batch in batches:
            for value in batch["text"]:
                counts = ngram_counts(value.as_py())
                if counts is not None:
                    found[:-1] += counts > 0
                    found[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(found)), pa.array(found[found > 0])], ["feature", "n"])

    frequency = np.zeros(FEATURES + 1)
    for row in known.select("text").mapInArrow(documents_with, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect():
        frequency[row["feature"]] = row["n"]
    idf = (np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1).astype(np.float32)

    texts = known.select("lang", F.xxhash64("text").alias("text")).distinct()
    sizes = {row["lang"]: row["count"] for row in texts.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], idf, np.zeros((0, FEATURES + 1)), 1.0)
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    below = F.lit(False)
    for name, n in sizes.items():
        below |= (F.col("lang") == name) & (place < int((1 << 30) * min(1.0, sample / n)))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, name, at in zip(batch["text"], batch["lang"].to_pylist(), batch["place"].to_pylist()):
                counts = ngram_counts(value.as_py())
                if counts is not None:
                    vector = tf_idf(counts, idf)
                    index = np.flatnonzero(vector)
                    rows.append({"place": at, "lang": name, "at": index.astype("<u2").tobytes(), "value": vector[index].astype("<f2").tobytes(), "size": len(value.as_py()), "share": word_share(counts, len(value.as_py()))})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("place", pa.int64()), ("lang", pa.string()), ("at", pa.binary()), ("value", pa.binary()), ("size", pa.int64()), ("share", pa.float64())]))

    chosen = known.filter(below).dropDuplicates(["lang", "text"]).select("text", "lang", place.alias("place"))
    rows = sorted(chosen.mapInArrow(vectors, "place long, lang string, at binary, value binary, size long, share double").collect())
    examples = [
        (np.append(np.frombuffer(row["at"], "<u2").astype(np.int64), FEATURES), np.append(np.frombuffer(row["value"], "<f2").astype(float), 1.0), languages.index(row["lang"]))
        for row in rows
    ]
    if not examples:
        return LanguageModel([], idf, np.zeros((0, FEATURES + 1)), 1.0)
    fitted = [x for i, x in enumerate(examples) if i % 5]
    held = [x for i, x in enumerate(examples) if i % 5 == 0]
    weights = fit_ftrl(fitted or held, len(languages))
    scores, labels = np.array([weights[:, at] @ value for at, value, _ in held]), np.array([label for *_, label in held])
    own = scores[np.arange(len(held)), labels] * np.array([row["share"] for row in rows[::5]])
    usual = usual_evidence(own, np.array([row["size"] for row in rows[::5]]), labels, len(languages))
    return LanguageModel(languages, idf, weights.astype(np.float32), fit_temperature(scores, labels), usual)


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add lang_pred and score, the probability of that language, from the whole text alone.

    A text that is null or has no letter gets ``und`` and 0. Older columns of these names
    are replaced.
    """
    docs = docs.drop("lang_pred", "score")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.score(value.as_py()) for value in batch[text]]
            columns = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(add, T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))


def in_known_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The documents whose text the model knows the language of; null texts go."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.knows(value.as_py()) for value in batch[text]], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(key: str = "doc_id"):
    """Whether a document is kept from training: a third of all, by a checksum of its key."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % 3 == 1


def language_report(docs: DataFrame) -> DataFrame:
    """The predicted language of every document, by a model trained on the other two thirds."""
    model = train_language_model(docs.filter(~held_out()))
    return predict_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
