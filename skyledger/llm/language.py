"""Language identification with a string kernel.

The kernel of two texts is the number of character n-grams, of lengths 1 to 3, that occur in both,
normalised so that a text scores 1 with itself: the blended-spectrum presence kernel (Ionescu,
Popescu and Cahill, 2014). One ridge regression per language is fitted in the span of a few hundred
landmark texts (the Nyström method).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    as_list,
    run_start_mask,
    distinct,
    pack_lists,
    slice_by_size,
)
from skyledger.llm.scratch import ScratchSpace
from skyledger.llm.texts import slice_texts, sanitize_text, with_text_columns
from skyledger.operators.relational import top_per_group

UNDETERMINED = "und"
# Landmarks are broadcast to every task, so cap their length in characters.
LANDMARK_CHARS = 2000
_CHAR_BITS = 21
_MAX_CELLS_PER_BATCH = 2**21


@dataclass(frozen=True)
class LanguageModel:
    """Per-language weights for the landmark n-grams, which are sorted in ascending order."""

    languages: Sequence[str]
    ngrams: np.ndarray
    weights: np.ndarray


def has_letter() -> Column:
    """Return whether `text` contains a letter, which is required to identify its language."""
    return F.col("text").rlike(r"\p{L}")


def fit_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = 1000,
    num_landmarks: int = 512,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, ignoring rows with a null language or no letters.

    Training samples at most `texts_per_language` distinct texts per language by hash, so it does
    not depend on row order or partitioning. `num_landmarks` is split evenly across languages, and
    ValueError is raised if there are more languages than landmarks. Returns an empty model if
    there are no usable rows.
    """
    with ScratchSpace(labelled_df.sparkSession) as scratch:
        languages, sample_df = _sample_per_language(
            labelled_df, texts_per_language, num_landmarks
        )
        if not languages:
            return LanguageModel(
                [], np.empty(0, np.int64), np.empty((0, 0), np.float32)
            )
        sample_df = scratch.store(sample_df, "language-sample")
        spectra = [
            _ngram_spectrum(text)
            for text in _select_landmarks(sample_df, num_landmarks // len(languages))
        ]
        ngrams = distinct(np.concatenate(spectra))
        landmark_indices = [np.searchsorted(ngrams, spectrum) for spectrum in spectra]
        gram, moments = _normal_equations(
            sample_df, ngrams, landmark_indices, languages
        )

    penalty = ridge * _kernel_matrix(spectra, ngrams, landmark_indices)
    coefficients = np.linalg.lstsq(gram + penalty, moments, rcond=1e-10)[0]
    # A text's scores are presence @ landmarks.T @ coefficients; precompute the last product.
    weights = np.zeros((len(ngrams), len(languages)), np.float32)
    for indices, row in zip(landmark_indices, coefficients):
        weights[indices] += row / np.sqrt(len(indices))
    return LanguageModel(languages, ngrams, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score` from 0 to 1, using the full `text` as the only input.

    The score is the highest regression output, so it is low for mixed texts and unknown scripts.
    Ties go to the first language by name. A text that is null or has no letters gets `und` with
    score 0, as does every text if the model is empty. Rows are scored independently, and existing
    `lang_pred` and `score` columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.ngrams, model.weights)
    )
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict(batch: pa.Array) -> dict:
        ngrams, weights = broadcast_model.value
        texts = as_list(batch)
        label_indices = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        valid_rows = [i for i, text in enumerate(texts) if any(map(str.isalpha, text))]
        if valid_rows and weights.size:
            spectra = [_ngram_spectrum(texts[i]) for i in valid_rows]
            outputs = np.concatenate(
                [
                    vectors @ weights
                    for vectors in _iter_presence_vectors(spectra, ngrams)
                ]
            )
            label_indices[valid_rows], scores[valid_rows] = outputs.argmax(
                1
            ), outputs.max(1).clip(0, 1)
        return {
            "lang_pred": pa.array(labels[label_indices], pa.string()),
            "score": scores,
        }

    return with_text_columns(docs, predict, "lang_pred string, score double")


def _sample_per_language(
    labelled_df: DataFrame, sample_size: int, max_languages: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted languages and a stratified sample of the texts with the smallest hashes."""
    valid_df = labelled_df.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).filter(F.col("lang").isNotNull() & has_letter())
    text_counts = valid_df.groupBy("lang").agg(F.approx_count_distinct("text"))
    text_counts = dict(text_counts.limit(max_languages + 1).collect())
    if len(text_counts) > max_languages:
        raise ValueError(f"{max_languages} landmarks are too few for so many languages")
    # Downsample each language first, so only about twice the sample size is sorted and shuffled.
    fractions = F.lit(
        [2 * (sample_size + 20) / count for count in text_counts.values()]
    ).cast("array<double>")
    fraction = F.map_from_arrays(
        F.lit(list(text_counts)).cast("array<string>"), fractions
    )[F.col("lang")]
    hashed_df = valid_df.withColumn("ticket", F.xxhash64("text") / 2.0**64 + 0.5)
    downsampled_df = hashed_df.filter(F.col("ticket") <= fraction).distinct()
    return sorted(text_counts), top_per_group(
        downsampled_df, ["lang"], ["ticket"], sample_size, "place"
    )


def _select_landmarks(sample_df: DataFrame, per_language: int) -> list[str]:
    """Select landmark passages from the sample. Any string is valid, so long texts are split."""
    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{LANDMARK_CHARS}}}"), 0)
    passages_df = sample_df.select("lang", F.explode(chunks).alias("passage"))
    landmarks_df = top_per_group(
        passages_df, ["lang"], [F.xxhash64("passage")], per_language, "place"
    )
    return sorted({row.passage for row in landmarks_df.collect()})


def _normal_equations(
    sample_df: DataFrame,
    ngrams: np.ndarray,
    landmark_indices: list[np.ndarray],
    languages: list[str],
) -> list[np.ndarray]:
    """Compute K'K and K'Y for the sample's kernel matrix K and one-versus-rest targets Y."""
    broadcast_landmarks = sample_df.sparkSession.sparkContext.broadcast(
        (ngrams, landmark_indices)
    )
    num_rows = len(landmark_indices)
    num_cols = len(landmark_indices) + len(languages)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((num_rows, num_cols))
        for batch in batches:
            for row_slice in slice_texts(batch["text"]):
                spectra = [
                    _ngram_spectrum(text) for text in as_list(batch["text"][row_slice])
                ]
                kernel = _kernel_matrix(spectra, *broadcast_landmarks.value)
                targets = np.equal.outer(as_list(batch["lang"][row_slice]), languages)
                total += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch(
            {"cells": pack_lists(total.ravel(), np.array([total.size]))}
        )

    coalesced_df = sample_df.select("lang", "text").coalesce(len(languages))
    cells_df = coalesced_df.mapInArrow(
        compute_partial_sums, "cells array<double>"
    ).select(F.posexplode("cells"))
    sums = (
        cells_df.groupBy("pos").agg(F.sum("col").alias("sum")).toArrow().sort_by("pos")
    )
    return np.hsplit(sums["sum"].to_numpy().reshape(num_rows, num_cols), [num_rows])


def _ngram_spectrum(text: str) -> np.ndarray:
    """Return the text's distinct n-grams of lengths 1 to 3 as packed integers, sorted ascending."""
    padded = f" {text.lower()} ".replace("\n", " ")
    chars = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.int64) + 1
    spectrum = [
        distinct((chars[:-2] << _CHAR_BITS | chars[1:-1]) << _CHAR_BITS | chars[2:])
    ]
    # Every shorter n-gram is a prefix of a longer one, except at the end of the text.
    for suffix in (chars[-2] << _CHAR_BITS | chars[-1], chars[-1]):
        prefixes = spectrum[0] >> _CHAR_BITS
        spectrum.insert(
            0, distinct(np.append(prefixes[run_start_mask(prefixes)], suffix))
        )
    return np.concatenate(spectrum)


def _iter_presence_vectors(
    spectra: list[np.ndarray], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the texts' L2-normalised presence vectors, restricted to `ngrams`, in bounded batches."""
    for row_slice in slice_by_size(
        np.full(len(spectra), len(ngrams)), _MAX_CELLS_PER_BATCH
    ):
        vectors = np.zeros((len(spectra[row_slice]), len(ngrams)))
        for vector, spectrum in zip(vectors, spectra[row_slice]):
            indices = np.searchsorted(ngrams, spectrum).clip(max=len(ngrams) - 1)
            vector[indices[ngrams[indices] == spectrum]] = len(spectrum) ** -0.5
        yield vectors


def _kernel_matrix(
    spectra: list[np.ndarray], ngrams: np.ndarray, landmark_indices: list[np.ndarray]
) -> np.ndarray:
    """Compute the text-by-landmark kernel matrix, given each landmark's indices into `ngrams`."""
    blocks = []
    for vectors in _iter_presence_vectors(spectra, ngrams):
        by_ngram = np.ascontiguousarray(vectors.T)
        blocks.append(
            [
                by_ngram[indices].sum(0) / np.sqrt(len(indices))
                for indices in landmark_indices
            ]
        )
    return np.hstack(blocks).T
