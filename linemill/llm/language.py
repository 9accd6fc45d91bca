"""Hierarchical language identification: predict the language family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) on hashed character n-grams. The SVM for two
related languages is trained on only those two, so its weights focus on the features that distinguish them. The
SVMs are trained in parallel, one per Spark group, by dual coordinate descent (Hsieh et al., 2008).
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.hashing import GOLDEN_GAMMA, SPARSE_VECTOR, SparseVector, unit_vector
from linemill.llm.tasks import apply_text_udf
from linemill.llm.training import labelled_sample, sparse_vectors
from linemill.operators.joins import lookup_join
from linemill.scratch import checkpoint

UNDETERMINED = "und"
FEATURE_BITS = 16
MAX_NGRAM_LENGTH = 4
MAX_EXAMPLES_PER_LANGUAGE = 1_000
EXCERPTS_PER_EXAMPLE = 3
EXCERPT_CHARACTERS = 24
MAX_EPOCHS = 30
TOLERANCE = 0.01
# Sigmoid slope that maps a text on the SVM margin (decision value 1) to 98% confidence.
MARGIN_SLOPE = 4.0

# ISO 639-1 codes by family. An unlisted label is treated as its own family.
LANGUAGE_FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "austronesian": ("id", "jv", "ms", "su", "tl"),
    "dravidian": ("kn", "ml", "ta", "te"),
}

# Key of the classifier that predicts the family. All other classifiers are keyed by family name.
_FAMILY_CLASSIFIER_KEY = ""


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Class labels (``entrants``) and one ``weights`` column per pair of classes, in ``combinations`` order."""

    entrants: Sequence[str]
    weights: np.ndarray

    def winner(self, features: SparseVector) -> tuple[str, float]:
        """Return the class with the most pairwise votes and a confidence based on its lowest decision value.

        Ties are broken by the larger sum of decision values, then by class order.
        """
        n_classes = len(self.entrants)
        if n_classes == 1:
            return self.entrants[0], 1.0
        indices, values = features
        margins: list[list[float]] = [[] for _ in range(n_classes)]
        decisions = (values @ self.weights[indices]).tolist()
        for (first, second), decision in zip(
            combinations(range(n_classes), 2), decisions
        ):
            margins[first].append(decision)
            margins[second].append(-decision)
        best = max(
            range(n_classes),
            key=lambda i: (sum(margin > 0 for margin in margins[i]), sum(margins[i])),
        )
        return self.entrants[best], 0.5 + 0.5 * math.tanh(
            MARGIN_SLOPE * min(margins[best]) / 2
        )


@dataclass(frozen=True)
class LanguageModel:
    """One-vs-one classifiers keyed by name. Model size depends on the number of languages, not on corpus size."""

    tournaments: Mapping[str, OneVsOneClassifier]

    def predict(self, text: str) -> tuple[str, float]:
        """Return the language and a confidence in [0, 1], or ``und`` and 0 for an empty model or text without letters."""
        if not self.tournaments or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        features = character_features(text)
        family, family_confidence = self.tournaments[_FAMILY_CLASSIFIER_KEY].winner(
            features
        )
        language, language_confidence = self.tournaments[family].winner(features)
        return language, family_confidence * language_confidence


def character_features(text: str) -> SparseVector:
    """Hash the character n-grams of the full text, after lowercasing and collapsing non-letter runs to one space."""
    characters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<U1")
    is_letter = np.char.isalpha(characters)
    code_points = np.where(is_letter, characters.view(np.uint32), ord(" "))
    code_points = code_points[is_letter | np.append(True, is_letter[:-1])].astype(
        np.uint64
    )
    ngrams = [code_points * GOLDEN_GAMMA]
    for offset in range(1, MAX_NGRAM_LENGTH):
        ngrams.append((ngrams[-1][:-1] + code_points[offset:]) * GOLDEN_GAMMA)
    return unit_vector(np.concatenate(ngrams), FEATURE_BITS)


def train_language_model(
    labelled_df: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    max_examples: int = MAX_EXAMPLES_PER_LANGUAGE,
    cost: float = 1.0,
) -> LanguageModel:
    """Train a model on ``(doc_id, text, lang)`` rows, sampling at most ``max_examples`` documents per language.

    The same cap applies to each class of a pairwise SVM, so task size does not grow with the corpus. Rows with a
    null id or language, and texts without letters, are ignored. ``cost`` is the SVM penalty for margin violations.
    """
    spark = labelled_df.sparkSession
    docs_df = labelled_df.select("doc_id", "text", F.col("lang").alias("label"))
    sample_df = labelled_sample(docs_df, docs_df, max_examples, per_label=True).filter(
        F.col("text").rlike(r"\p{L}")
    )
    features = apply_text_udf(character_features, SPARSE_VECTOR).alias("features")
    examples_df = checkpoint(
        _augment_with_excerpts(sample_df).select(
            "position", "label", "excerpt_no", features
        )
    )
    languages_by_family = _group_by_family(
        sorted(row.label for row in examples_df.select("label").distinct().collect()),
        families,
    )
    if not languages_by_family:
        return LanguageModel({})

    class_maps = {_FAMILY_CLASSIFIER_KEY: languages_by_family}
    class_maps |= {
        family: {language: [language] for language in languages}
        for family, languages in languages_by_family.items()
    }
    class_pairs = [
        (name, pair)
        for name, class_map in class_maps.items()
        for pair in combinations(class_map.values(), 2)
    ]
    assignments = [
        (pair_id, language, sign, math.ceil(max_examples / len(class_languages)))
        for pair_id, (_, pair) in enumerate(class_pairs)
        for sign, class_languages in zip((1, -1), pair)
        for language in class_languages
    ]
    weights = _fit_pairwise_svms(
        examples_df,
        spark.createDataFrame(
            assignments, "duel int, label string, sign int, quota int"
        ),
        cost,
    )
    pair_ids = {
        name: [
            i
            for i, (classifier_name, _) in enumerate(class_pairs)
            if classifier_name == name
        ]
        for name in class_maps
    }
    return LanguageModel(
        {
            name: OneVsOneClassifier(
                list(class_maps[name]), weights[pair_ids[name]].T.copy()
            )
            for name in class_maps
        }
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, computed from each row's full text without a shuffle.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no languages.
    """
    predictions_df = docs_df.withColumn(
        "lang_pred",
        apply_text_udf(model.predict, "struct<language: string, score: double>"),
    )
    return predictions_df.withColumns(
        {"lang_pred": F.col("lang_pred.language"), "score": F.col("lang_pred.score")}
    )


def fit_svm(
    examples: Sequence[SparseVector],
    signs: Sequence[int],
    cost: float,
    tolerance: float = TOLERANCE,
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss and balanced class weights, and return its weight vector."""
    weights = np.zeros(2**FEATURE_BITS)
    duals = np.zeros(len(examples))
    ridge = {sign: signs.count(sign) / (cost * len(signs)) for sign in (1, -1)}
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(examples)).tolist():
            (indices, values), sign = examples[i], signs[i]
            gradient = sign * (weights[indices] @ values) - 1 + ridge[sign] * duals[i]
            if step := max(-gradient / (1 + ridge[sign]), -duals[i]):
                duals[i] += step
                weights[indices] += step * sign * values
                max_step = max(max_step, abs(step))
        if max_step < tolerance:
            break
    return weights.astype(np.float32)


def _augment_with_excerpts(sample_df: DataFrame) -> DataFrame:
    """Return each text plus a few short excerpts, since training only on full documents transfers poorly to short texts."""
    stride = F.length("text") / (EXCERPTS_PER_EXAMPLE + 1)
    starts = [(stride * i).cast("int") for i in range(1, EXCERPTS_PER_EXAMPLE + 1)]
    texts = F.array(
        "text",
        *[F.substring("text", start, F.lit(EXCERPT_CHARACTERS)) for start in starts],
    )
    return sample_df.select(
        "position", "label", F.posexplode(texts).alias("excerpt_no", "text")
    )


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> dict[str, list[str]]:
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    languages_by_family: dict[str, list[str]] = {}
    for language in languages:
        languages_by_family.setdefault(
            family_by_language.get(language, f"only {language}"), []
        ).append(language)
    return languages_by_family


def _fit_pairwise_svms(
    examples_df: DataFrame, assignments_df: DataFrame, cost: float
) -> np.ndarray:
    """Fit one SVM per class pair and return one row of weights for each.

    ``assignments_df`` gives each language's ``sign`` and example ``quota`` in a pair, identified by ``duel``.
    """

    def fit_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in ("position", "label", "excerpt_no")]
        )
        vectors = list(sparse_vectors(table["features"].combine_chunks()))
        return pa.table(
            {
                "duel": table["duel"][:1],
                "weights": [fit_svm(vectors, table["sign"].to_pylist(), cost)],
            }
        )

    training_df = lookup_join(examples_df, assignments_df, ["label"]).filter(
        F.col("position") <= F.col("quota")
    )
    weights_table = (
        training_df.groupBy("duel")
        .applyInArrow(fit_pair, "duel int, weights array<float>")
        .toArrow()
        .sort_by("duel")
    )
    return (
        weights_table["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 2**FEATURE_BITS)
    )
