"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier over character n-grams predicts
each bit, and the language whose codeword loses least against the predicted bits wins. Bits
that were often wrong for a language in training count less for it.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.batches import parts

UNDETERMINED = "und"
BUCKETS = 4096
ROWS = 256  # texts counted at a time


@lru_cache(1)
def _letters() -> np.ndarray:
    """For every code point, its lower case if it is a letter, else a space."""
    table = np.full(0x110000, 32, np.uint64)
    for c in range(0x110000):
        if unicodedata.category(ch := chr(c))[0] == "L":
            table[c] = ord(ch.lower()[0])
    return table


def ngram_profiles(texts: list[str]) -> np.ndarray:
    """A unit vector of hashed character n-grams (1 to 3 letters, word edges included) for each
    text; zeros for a text without letters."""
    joined = "\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass")
    points = _letters()[np.frombuffer(joined, np.uint32)]
    letter = points != 32
    kept = letter | np.concatenate(([True], letter[:-1]))
    rows = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])[kept]
    points = points[kept]
    counts = np.zeros(len(texts) * BUCKETS, np.float32)
    gram = points
    for size in (1, 2, 3):
        if size > 1:
            gram = gram[:-1] * np.uint64(0x9E3779B97F4A7C15) + points[size - 1:]
        bucket = ((gram + np.uint64(size)) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(52)
        counts += np.bincount(rows[:len(gram)] * BUCKETS + bucket.astype(np.int64), minlength=len(counts))
    counts = np.sqrt(counts.reshape(len(texts), BUCKETS))
    counts[np.bincount(rows, points != 32, len(texts)) == 0] = 0
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def codewords(count: int) -> np.ndarray:
    """Codewords of +1 and -1, one row per class: every way to split up to 5 classes in two,
    else the best-separated of 200 random codes of 10 bits per doubling of the classes."""
    if count <= 5:
        splits = np.arange(1, 1 << (count - 1)) if count > 1 else np.zeros(1, np.int64)
        return np.array([[1 if not k or not (s >> (k - 1)) & 1 else -1 for s in splits] for k in range(count)], np.float64)
    random, best = np.random.default_rng(7), None
    for _ in range(200):
        code = random.choice([-1.0, 1.0], (count, int(np.ceil(10 * np.log2(count)))))
        near = np.abs(code @ code.T - np.diag(np.full(count, code.shape[1]))).max()
        if best is None or near < best[0]:
            best = near, code
    return best[1]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # language x bit
    trust: np.ndarray  # language x bit: share of training rows with the right bit, rows sum to 1
    weights: np.ndarray  # n-gram bucket x bit

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text. The score is 1 - loss / loss of the runner-up."""
        profiles = ngram_profiles(texts)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        bits = profiles @ self.weights
        loss = np.stack([(trust * np.exp(-2 * code * bits)).sum(1) for code, trust in zip(self.codes, self.trust)], 1)
        first = loss.argmin(1)
        ordered = np.sort(loss, 1)
        score = 1 - ordered[:, 0] / ordered[:, 1] if len(self.languages) > 1 else np.ones(len(texts))
        some = profiles.any(1)
        return [self.languages[k] if s else UNDETERMINED for k, s in zip(first, some)], np.where(some, np.clip(score, 0, 1), 0.0)


def train(labelled: DataFrame, *, sample_rows: int = 2000, ridge: float = 0.1) -> LanguageModel:
    """Fit a model on rows of (id, text, lang) whose ``lang`` is not null.

    It learns every language that has a text with letters, from about ``sample_rows`` rows, spread
    evenly over the languages and chosen by a hash of the id. Each language gives at least one
    row; what the driver receives is bounded by that. Without labelled rows the model answers
    ``und`` for every text.
    """
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("chance", chance)
    counts = labelled.groupBy("lang").agg(F.count("*").alias("count"), F.min("chance").alias("first")).collect()
    if not counts:
        return LanguageModel([], *[np.zeros((0, 0))] * 3)
    each = max(2, sample_rows // len(counts))
    share = F.create_map(*[F.lit(x) for row in counts for x in (row["lang"], max(row["first"], min(1.0, each / row["count"])))])

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _small(batch):
                made = ngram_profiles([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([row.astype(np.float32).tobytes() for row in made])], ["lang", "profile"])

    sample = labelled.where(F.col("chance") <= share[F.col("lang")]).select("text", "lang").mapInArrow(profiles, "lang string, profile binary").toPandas()
    sample = sample[[any(p) for p in sample.profile]]
    languages = sorted(sample.lang.unique())
    if not languages:
        return LanguageModel([], *[np.zeros((0, 0))] * 3)
    which = np.searchsorted(languages, sample.lang.to_numpy(str))
    # The driver holds the profiles once: rows are copied one by one, and weighted in place.
    x = np.empty((len(sample), BUCKETS))
    for row, profile in zip(x, sample.pop("profile")):
        row[:] = np.frombuffer(profile, np.float32)
    codes = codewords(len(languages))
    weight = 1 / np.bincount(which)[which]  # each language counts alike
    weight = np.sqrt(weight / weight.mean())[:, None]
    x *= weight
    solved = np.linalg.solve(x @ x.T + ridge * np.eye(len(x)), codes[which] * weight)
    weights = x.T @ solved
    right = (np.sign(x @ weights) == codes[which]).astype(float)
    trust = np.stack([right[which == k].mean(0) for k in range(len(languages))]) + 1e-6
    return LanguageModel(languages, codes, trust / trust.sum(1, keepdims=True), weights)


def _small(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for part in parts(batch, "text"):
        for start in range(0, len(part), ROWS):
            yield part.slice(start, ROWS)


def identify(documents: DataFrame, model: LanguageModel, *, id_column: str = "doc_id", text_column: str = "text",
             least_score: float = 0.1) -> DataFrame:
    """Predict the language of every whole text: columns doc_id, lang_pred, score, ambiguous.

    One row per input row; only the text decides. A text that is null, empty or without letters
    is ``und`` with score 0. ``ambiguous`` marks scores under ``least_score``, where the two
    nearest codewords are about as near. Ties go to the language first in the alphabet.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _small(batch):
                languages, score = model.predict([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(languages), pa.array(score), pa.array(score < least_score)],
                                                 ["doc_id", "lang_pred", "score", "ambiguous"])

    kind = documents.schema[id_column].dataType.simpleString()
    return (documents.select(documents[id_column].alias("doc_id"), documents[text_column].alias("text"))
            .mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean"))


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, kept out of training to measure accuracy."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, from a model that never saw the held-out fifth."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    seen = documents.where(~held_out(F.col("doc_id")))
    model = train(seen.select(F.col("doc_id").alias("id"), "text", "lang"))
    found = identify(documents, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")
