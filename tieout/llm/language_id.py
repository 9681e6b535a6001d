"""Language identification by kernel ridge regression on a string kernel (Ionescu et al., 2016).

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two
texts share, normalised so that self-similarity is 1. The Nyström method restricts the model to
kernels against a fixed number of landmark texts. Each task then only accumulates the small normal
equations for its own partition, so training scales to any number of documents.

Texts are never truncated. Duplicate rows and null ids are preserved, empty input returns no rows, and
extra columns are ignored regardless of their names.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tieout.llm.tasks import map_batches, map_texts, iter_text_chunks

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# N-grams are hashed to feature indices of this many bits, which bounds the model size.
_HASH_BITS = 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_MATMUL_BATCH_SIZE = 128
_CHUNK_CHARS = 1 << 18


def hash_ngram_features(text: str, max_n: int) -> np.ndarray:
    """Hash the character n-grams of the lower-cased text into a boolean presence vector."""
    features = np.zeros(1 << _HASH_BITS, bool)
    padded = f" {text.lower()} "
    for start in range(0, len(padded), _CHUNK_CHARS):
        chars = np.frombuffer(
            padded[start : start + _CHUNK_CHARS + max_n - 1].encode("utf-32-le"), "<u4"
        )
        hashes = np.zeros(len(chars) + 1, np.uint32)
        for n in range(max_n):
            hashes = (hashes[:-1] + chars[n:]) * _HASH_MULTIPLIER
            features[(hashes >> (32 - _HASH_BITS)).astype(np.intp)] = True
    return features


@dataclass(frozen=True)
class NgramVectorizer:
    """Converts texts to presence matrices over the landmarks' feature indices (``slots``); no others can match."""

    slots: np.ndarray
    max_n: int

    def times(self, texts: Sequence[str], matrix: np.ndarray) -> np.ndarray:
        """Multiply the texts' L2-normalised presence vectors by a matrix with one row per feature, in batches."""
        products = np.empty((len(texts), matrix.shape[1]))
        presence = np.empty(
            (min(len(texts), _MATMUL_BATCH_SIZE), len(self.slots)), np.float32
        )
        for start in range(0, len(texts), _MATMUL_BATCH_SIZE):
            batch = texts[start : start + _MATMUL_BATCH_SIZE]
            nnz = []
            for row, text in zip(presence, batch):
                features = hash_ngram_features(text, self.max_n)
                row[:] = features.take(self.slots)
                nnz.append(np.count_nonzero(features))
            products[start : start + len(batch)] = (
                presence[: len(batch)] @ matrix / np.sqrt(nnz)[:, None]
            )
        return products

    def matrix_of(self, landmarks: Sequence[np.ndarray]) -> np.ndarray:
        """Build a matrix with one L2-normalised presence column per landmark, given their feature indices."""
        matrix = np.zeros((len(self.slots), len(landmarks)), np.float32)
        for column, indices in enumerate(landmarks):
            matrix[np.searchsorted(self.slots, indices), column] = len(indices) ** -0.5
        return matrix


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``weights`` is the landmark matrix times the dual coefficients, so one matrix product scores a batch.
    """

    languages: Sequence[str]
    spectra: NgramVectorizer
    weights: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and a ``score`` in [0, 1] for each row.

        Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model is empty.
        Ties are broken alphabetically by language.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        return map_texts(
            docs,
            lambda texts: model.value.classify(texts.to_pylist()),
            "lang_pred string, score double",
        )

    def classify(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            valid_indices = [
                i for i, text in enumerate(texts) if any(map(str.isalpha, text))
            ]
            class_scores = self.spectra.times(
                [texts[i] for i in valid_indices], self.weights
            )
            predictions[valid_indices] = np.array(self.languages, object)[
                class_scores.argmax(axis=1)
            ]
            scores[valid_indices] = class_scores.max(axis=1).clip(0, 1)
        return predictions, scores


def fit_language_model(
    labelled: DataFrame, num_landmarks: int = 256, max_n: int = 3, ridge: float = 0.01
) -> LanguageModel:
    """Fit a one-vs-rest regression per language on rows with a non-null ``lang`` and at least one letter in the text.

    Rows are not deduplicated. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    examples = labelled.select("text", "lang").filter("lang IS NOT NULL")
    language_count = examples.select("lang").distinct().count()
    if language_count > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")

    # Give each language the same number of hash buckets, and use each bucket's minimum-hash text as a landmark.
    train_df = examples.filter(col("text").rlike(r"\p{L}"))
    bucket = pmod(
        xxhash64("text"), lit(max(1, num_landmarks // max(language_count, 1)))
    )
    samples = (
        train_df.groupBy("lang", bucket)
        .agg(F.min(xxhash64("text")).alias("key"))
        .collect()
    )
    languages = sorted({sample.lang for sample in samples})
    if not languages:
        return LanguageModel(
            (), NgramVectorizer(np.zeros(0, int), max_n), np.zeros((0, 0), np.float32)
        )

    landmark_features = _collect_landmark_features(
        train_df, [sample.key for sample in samples], max_n
    )
    vectorizer = NgramVectorizer(
        np.unique(np.concatenate(landmark_features)).astype(np.intp), max_n
    )
    moments = _build_normal_equations(
        train_df, languages, vectorizer, landmark_features
    )
    gram = moments[:, : len(landmark_features)]
    targets = moments[:, len(landmark_features) :]

    # Whiten by the landmark kernel matrix to get Nyström features, reducing this to ordinary ridge regression.
    matrix = vectorizer.matrix_of(landmark_features)
    eigenvalues, eigenvectors = np.linalg.eigh((matrix.T @ matrix).astype(float))
    whiten = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    dual_coef = whiten @ np.linalg.solve(
        whiten.T @ gram @ whiten + ridge * np.eye(whiten.shape[1]), whiten.T @ targets
    )
    return LanguageModel(languages, vectorizer, matrix @ dual_coef.astype(np.float32))


def _collect_landmark_features(
    train_df: DataFrame, keys: list[int], max_n: int
) -> list[np.ndarray]:
    """Collect the non-zero feature indices of each text whose hash is in ``keys``."""
    landmarks = train_df.withColumn("key", xxhash64("text")).filter(
        col("key").isin(keys)
    )

    def pack_features(texts: pa.StringArray) -> list:
        return [
            [
                np.packbits(hash_ngram_features(text, max_n)).tobytes()
                for text in texts.to_pylist()
            ]
        ]

    rows = map_texts(
        landmarks.dropDuplicates(["key"]),
        pack_features,
        "present binary",
        keep=("key",),
    ).collect()
    feature_vectors = (
        np.unpackbits(np.frombuffer(row.present, np.uint8)) for row in sorted(rows)
    )
    return [np.flatnonzero(features).astype(np.int32) for features in feature_vectors]


def _build_normal_equations(
    train_df: DataFrame,
    languages: Sequence[str],
    vectorizer: NgramVectorizer,
    landmarks: Sequence[np.ndarray],
) -> np.ndarray:
    """Compute ``K' [K Y]``, where K is the row-by-landmark kernel matrix and Y holds one-hot language labels."""
    broadcast = train_df.sparkSession.sparkContext.broadcast((vectorizer, landmarks))
    num_cols = len(landmarks) + len(languages)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        local_vectorizer, local_landmarks = broadcast.value
        matrix = local_vectorizer.matrix_of(local_landmarks)
        total = np.zeros((len(local_landmarks), num_cols))
        for chunk, texts in iter_text_chunks(batches):
            kernels = local_vectorizer.times(texts.to_pylist(), matrix)
            targets = chunk.column("lang").to_numpy(zero_copy_only=False)[
                :, None
            ] == np.array(languages, object)
            total += kernels.T @ np.hstack([kernels, targets])
        indices = np.flatnonzero(total)
        yield [indices, total.ravel()[indices]]

    sums = (
        map_batches(train_df, sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    return np.bincount(
        sums[0].to_numpy(), sums[1].to_numpy(), len(landmarks) * num_cols
    ).reshape(-1, num_cols)
