"""Two-stage language identification: predict the language family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams of the full text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, when, xxhash64

from gridbook.llm.arrays import binary_column, flat_bytes, chunk_ranges, value_lengths
from gridbook.llm.corpus import nest_row, unnest_row, text_or_empty
from gridbook.llm.ordering import with_hash_order_offset
from gridbook.sources.scratch import materialize
from gridbook.sources.tables import create_local_table

UNDETERMINED = "und"

# ISO 639-1 codes of easily confused languages, grouped by family. Any other label is treated as its own family.
_LANGUAGES_BY_FAMILY = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "turkic": "az kk ky tk tr tt uz",
    "indo-iranian": "bn fa gu hi ku mr ne pa ps ur",
    "malayo-polynesian": "id jv ms su tl",
}
FAMILIES = {
    language: family
    for family, languages in _LANGUAGES_BY_FAMILY.items()
    for language in languages.split()
}

_MAX_LANGUAGES = 256
_BATCH_CELLS = 1 << 18

# Training features are stored in 16-bit fixed point, where this value represents 1.0.
_FIXED_POINT_SCALE = 65535

# Odd 32-bit multipliers for hashing n-grams of two, three and four bytes.
_NGRAM_HASH_MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}

# Sigmoid slope, chosen so that a text on an SVM's margin boundary gets 95% confidence.
_CONFIDENCE_SLOPE = 3.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of `labels`, stored as columns of `weights`. A positive margin favours the first."""

    labels: list[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Sequence[np.ndarray],
        feature_bits: int,
        labels: np.ndarray,
        classes: Iterable[str],
    ) -> OneVsOneClassifier:
        """Train one SVM for each pair of `classes` on the rows labelled with either class."""
        class_names = sorted(set(classes))
        weights = np.zeros(
            (1 << feature_bits, len(class_names) * (len(class_names) - 1) // 2),
            np.float32,
        )
        for pair_index, (positive, negative) in enumerate(combinations(class_names, 2)):
            weights[:, pair_index] = fit_svm(
                features, (labels == positive).astype(int) - (labels == negative)
            )
        return cls(class_names, weights)

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted label and its minimum pairwise confidence, which also breaks voting ties."""
        margins = np.full(
            (len(features), len(self.labels), len(self.labels)), np.inf, np.float32
        )
        positive, negative = np.triu_indices(len(self.labels), 1)
        # Unlike matmul, einsum sums in the same order regardless of the other rows in the batch.
        margins[:, positive, negative] = np.einsum(
            "rf,mf->rm", features, np.ascontiguousarray(self.weights.T)
        )
        margins[:, negative, positive] = -margins[:, positive, negative]
        confidence = (
            1 + np.tanh(_CONFIDENCE_SLOPE / 2 * margins.min(axis=2).astype(float))
        ) / 2
        label_indices = np.argmax((margins > 0).sum(axis=2) + confidence / 2, axis=1)
        return (
            np.array(self.labels, object)[label_indices],
            confidence[np.arange(len(features)), label_indices],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A hierarchical model with one classifier across `families` and one `within` each family."""

    feature_bits: int
    families: OneVsOneClassifier
    within: Mapping[str, OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's `lang_pred` and `score`, the product of the two stages' confidences."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        for start, features in (
            _feature_batches(texts, self.feature_bits) if self.within else ()
        ):
            families, family_confidence = self.families.decide(features)
            for family in set(families):
                rows = np.flatnonzero(families == family)
                languages[start + rows], language_confidence = self.within[
                    family
                ].decide(features[rows])
                scores[start + rows] = family_confidence[rows] * language_confidence
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
        )


def fit_language_model(
    labelled_docs: DataFrame,
    families: Mapping[str, str] = FAMILIES,
    max_training_rows: int = 4000,
    feature_bits: int = 12,
) -> LanguageModel:
    """Train a model on the `text` and `lang` of at most `max_training_rows` rows, balanced across languages.

    The sample is deduplicated and selected by text hash, so it does not depend on row order. It uses
    `2 * max_training_rows * 2 ** feature_bits` bytes. Rows with a null label or no letters are ignored.
    """
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & _has_letter(text_or_empty())
    ).select("lang", "text")
    sample = _training_sample(valid_docs, max_training_rows)

    @arrow_udf("binary")
    def packed_features(texts: pa.Array) -> pa.Array:
        batches = _feature_batches(texts, feature_bits)
        quantised = np.concatenate(
            [
                (features * _FIXED_POINT_SCALE).astype(np.uint16)
                for _, features in batches
            ]
        )
        return binary_column(
            quantised.ravel(), np.arange(len(quantised) + 1) << feature_bits
        )

    rows = sorted(sample.select("lang", "lot", packed_features("text")).collect())
    features = [np.frombuffer(packed, np.uint16) for _, _, packed in rows]
    languages = np.array([row["lang"] for row in rows], object)
    family_labels = np.array(
        [families.get(language, language) for language in languages], object
    )
    fit = partial(OneVsOneClassifier.fit, features, feature_bits)
    language_classifiers = {
        family: fit(languages, languages[family_labels == family])
        for family in set(family_labels)
    }
    return LanguageModel(
        feature_bits, fit(family_labels, family_labels), language_classifiers
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a `score` between 0 and 1, based only on each document's full text.

    Texts that are null or have no letters get `und` with a score of 0, as do all texts if the model had no training
    data. Identical texts get identical predictions, and empty input produces empty output.
    """

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    predictions = nest_row(
        docs,
        predict(text_or_empty()).alias("answer"),
        _has_letter(text_or_empty()).alias("readable"),
    )
    return unnest_row(
        predictions,
        lang_pred=when(col("readable"), col("answer.lang_pred")).otherwise(
            UNDETERMINED
        ),
        score=when(col("readable"), col("answer.score")).otherwise(0.0),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose language is identified with a score of at least `min_score`.

    A model with no training data has no basis for rejecting a text, so in that case all rows with a letter are kept.
    """
    if not model.within:
        return docs.filter(_has_letter(text_or_empty()))
    predictions = identify_languages(nest_row(docs, "text"), model)
    return unnest_row(
        predictions.filter((col("score") > 0) & (col("score") >= min_score))
    )


def fit_svm(
    features: Sequence[np.ndarray],
    targets: np.ndarray,
    cost: float = 1.0,
    epochs: int = 12,
) -> np.ndarray:
    """Fit a hinge-loss linear SVM by dual coordinate descent (Hsieh et al., 2008) and return its weights.

    Feature rows are fixed-point unit vectors. Targets are +1 or -1, and rows with a target of 0 are skipped.
    """
    weights = np.zeros(len(features[0]), np.float32)
    alphas = [0.0] * len(targets)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for row in rng.permutation(np.flatnonzero(targets)).tolist():
            signed_features = features[row] * np.float32(
                targets[row] / _FIXED_POINT_SCALE
            )
            step = (
                min(max(alphas[row] + 1 - float(signed_features @ weights), 0.0), cost)
                - alphas[row]
            )
            if step:
                alphas[row] += step
                weights += step * signed_features
    return weights


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _training_sample(valid_docs: DataFrame, max_rows: int) -> DataFrame:
    """Sample distinct texts, stratified by language, taking those with the lowest text hash (`lot`)."""
    hashed_docs = valid_docs.withColumn("lot", xxhash64("text"))
    ranked_keys = with_hash_order_offset(
        materialize(hashed_docs.select("lang", "lot").distinct()), "lang"
    )
    sample_keys = (
        ranked_keys.orderBy("ahead", "lang")
        .limit(max_rows)
        .select("lang", "lot")
        .collect()
    )
    if len({language for language, _ in sample_keys}) > _MAX_LANGUAGES:
        raise ValueError(f"Cannot tell more than {_MAX_LANGUAGES} languages apart.")
    sample_keys_df = broadcast(
        create_local_table(
            valid_docs.sparkSession, "lang string, lot bigint", sample_keys
        )
    )
    return hashed_docs.join(sample_keys_df, ["lang", "lot"]).dropDuplicates(
        ["lang", "lot"]
    )


def _feature_batches(
    texts: pa.Array, feature_bits: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each batch's start index and features, the L2-normalised square roots of hashed n-gram counts."""
    for start, end in chunk_ranges(
        value_lengths(texts) + (1 << feature_bits), _BATCH_CELLS
    ):
        data, offsets = flat_bytes(texts.slice(start, end - start))
        # Pad each text with separators so that n-grams never span texts. Separator-only n-grams hash to bucket 0.
        padded = np.insert(_normalise_bytes(data), np.repeat(offsets, 3), 0).astype(
            np.uint32
        )
        row_offsets = np.repeat(
            np.arange(end - start, dtype=np.uint32) << feature_bits,
            np.diff(offsets) + 3,
        )
        counts = np.zeros((end - start) << feature_bits, np.float32)
        ngrams = padded[: len(row_offsets)]
        for width, multiplier in _NGRAM_HASH_MULTIPLIERS.items():
            ngrams = ngrams << 8 | padded[width - 1 :][: len(row_offsets)]
            counts += np.bincount(
                ngrams * np.uint32(multiplier) >> (32 - feature_bits) | row_offsets,
                minlength=len(counts),
            )
        counts = counts.reshape(end - start, -1)
        counts[:, 0] = 0
        yield start, np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _normalise_bytes(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII and Latin-1 letters in UTF-8 data, and replace all other ASCII bytes with 0."""
    lowercased = data | np.uint8(32)
    normalised = lowercased * (lowercased - np.uint8(ord("a")) < 26) + data * (
        data > 127
    )
    normalised[1:] |= (data[:-1] == 0xC3) * np.uint8(32)
    return normalised
