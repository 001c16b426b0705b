"""Language identification by kernel ridge regression on a blended-spectrum string kernel.

The kernel counts the distinct character n-grams of lengths 1 to 4 shared by two texts, and is
normalized to 1 for identical texts (Ionescu, Popescu and Cahill, "String Kernels for Native Language
Identification", 2016). The Nyström method restricts the regression to a set of landmark texts.
A one-vs-rest regression is fitted per language, with target 1 for that language and 0 otherwise.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from feedlens.frames import materialize
from feedlens.functions.columns import ColumnOrName
from feedlens.llm.common.rows import balanced_sample, sanitize_text
from feedlens.llm.common.tasks import Columns, map_batches, with_text_columns
from feedlens.llm.common.texts import CharacterTable, code_points, iter_slices
from feedlens.storage import brief_scratch

UNDETERMINED = "und"
MAX_EXAMPLES = 12_000
N_LANDMARKS = 384
RIDGE = 1e-2
MIN_SCORE = 0.25
_MAX_NGRAM_LENGTH = 4
# N-grams are hashed into this many columns.
_FEATURE_BITS = 16
_N_FEATURES = 2**_FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXTS_PER_BATCH = 64
_BYTES_PER_BATCH = 2**18
_EXAMPLES_PER_TASK = 1_000

# Lowercase letters and map all other characters to spaces.
_CASE_FOLD_TABLE = CharacterTable(
    lambda char: ord(char.lower()[0] if char.isalpha() else " ")
)


def ngram_presence_matrix(texts: pa.Array) -> np.ndarray:
    """Return a boolean row of hashed n-gram features per text, all False if it has no letters."""
    points = code_points(
        pc.binary_join_element_wise("", texts, "", " " * (_MAX_NGRAM_LENGTH - 1))
    )
    letters = (_CASE_FOLD_TABLE.of_points(points.values) - ord(" ")).view(np.uint32)
    row_offsets = points.row_numbers * _N_FEATURES
    presence = np.zeros((len(texts), _N_FEATURES), bool)
    hashes = np.zeros(len(letters) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = hashes[:-1] ^ hashes[:-1] >> 15
        hashes = (hashes + letters[offset:]) * (
            _HASH_MULTIPLIER + np.uint32(2 * offset << 20)
        )
        presence.reshape(-1)[
            row_offsets[offset:] + (hashes >> 32 - _FEATURE_BITS)
        ] = True
    # Runs of spaces hash to 0.
    presence[:, 0] = False
    return presence


def _iter_presence_batches(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
    return (
        (rows, ngram_presence_matrix(texts[rows]))
        for rows in iter_slices(texts, _BYTES_PER_BATCH, _TEXTS_PER_BATCH)
    )


def _norms(presence: np.ndarray) -> np.ndarray:
    return np.sqrt([[max(np.count_nonzero(row), 1)] for row in presence])


def compute_kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the pairwise kernel between the rows of two presence matrices."""
    shared_features = np.flatnonzero(left.any(axis=0) & right.any(axis=0))
    left_features, right_features = (
        presence.take(shared_features, axis=1).astype(np.float32)
        for presence in (left, right)
    )
    return (left_features @ right_features.T) / _norms(left) / _norms(right).T


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    `weights` is the product of the landmarks' presence matrix and their coefficients. Precomputing
    it gives the same scores as evaluating a kernel row per text, at lower cost.
    """

    languages: list[str]
    weights: np.ndarray

    def _identify(self, texts: pa.Array) -> Columns:
        predictions, scores = [], []
        for _, presence in _iter_presence_batches(texts):
            active_features = np.flatnonzero(presence.any(axis=0))
            outputs = (
                presence.take(active_features, axis=1).astype(float)
                @ self.weights[active_features]
                / _norms(presence)
            )
            top_languages = np.take(self.languages, outputs.argmax(axis=1))
            predictions += np.where(
                presence.any(axis=1), top_languages, UNDETERMINED
            ).tolist()
            scores += outputs.max(axis=1).clip(0, 1).round(9).tolist()
        return predictions, scores

    def predict(self, documents: DataFrame, text: ColumnOrName = "text") -> DataFrame:
        """Add `lang_pred` and `score`, that language's regression output clipped to [0, 1].

        Texts are never truncated. Null texts and texts without letters get `und` with score 0, and
        ties are broken alphabetically. All rows, including duplicates, and all other columns are
        preserved; existing output columns are replaced. Empty input produces empty output.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        def identify(texts: pa.Array) -> Columns:
            return broadcast_model.value._identify(texts)

        return with_text_columns(
            documents, text, identify, "lang_pred string, score double"
        )


def _pack_presence(texts: pa.Array) -> Columns:
    return [
        [
            np.packbits(row).tobytes()
            for _, presence in _iter_presence_batches(texts)
            for row in presence
        ]
    ]


def _unpack_presence(rows: list[bytes]) -> np.ndarray:
    return (
        np.unpackbits(np.frombuffer(b"".join(rows), np.uint8))
        .view(bool)
        .reshape(len(rows), -1)
    )


def _normal_equations(
    examples: DataFrame, landmarks: list[bytes], languages: list[str]
) -> np.ndarray:
    """Return [K'K | K'Y], where K is the example-landmark kernel and Y the one-hot targets."""
    broadcast_landmarks = examples.sparkSession.sparkContext.broadcast(landmarks)

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        landmark_presence = _unpack_presence(broadcast_landmarks.value)
        active_features = np.flatnonzero(landmark_presence.any(axis=0))
        landmark_features = (
            landmark_presence.take(active_features, axis=1).astype(np.float32).T
        )
        landmark_norms = _norms(landmark_presence).T
        sums = np.zeros(
            (len(landmark_presence), len(landmark_presence) + len(languages))
        )
        for batch in batches:
            targets = np.eye(len(languages))[
                pc.index_in(batch["label"], pa.array(languages))
            ]
            for rows, presence in _iter_presence_batches(batch["text"]):
                kernel = (
                    presence.take(active_features, axis=1).astype(np.float32)
                    @ landmark_features
                    / _norms(presence)
                    / landmark_norms
                )
                sums += kernel.T @ np.hstack([kernel, targets[rows]])
        yield [[sums.tobytes()]]

    repartitioned = examples.repartition(
        math.ceil(examples.count() / _EXAMPLES_PER_TASK)
    )
    partial_sums = map_batches(
        repartitioned, compute_partial_sums, "sums binary"
    ).collect()
    return sum(np.frombuffer(row.sums) for row in partial_sums).reshape(
        len(landmarks), -1
    )


def fit_languages(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "lang",
    max_examples: int = MAX_EXAMPLES,
    n_landmarks: int = N_LANDMARKS,
    ridge: float = RIDGE,
) -> LanguageModel:
    """Fit a model on at most `max_examples` labelled documents, balanced across languages.

    Landmarks are balanced the same way. Unlabelled rows are ignored, and texts without letters
    contribute nothing to the fit. Without training data, the model always predicts `und`.
    """
    labelled = documents.select(key, col(label).cast("string"), text).toDF(
        "id", "label", "text"
    )
    sample, languages = balanced_sample(labelled.dropna(subset="label"), max_examples)
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((_N_FEATURES, 1)))
    with brief_scratch(documents.sparkSession):
        examples = materialize(
            sample.withColumn("text", sanitize_text("text")), "examples"
        )
        landmark_examples = examples.where(
            col("draw") <= math.ceil(n_landmarks / len(languages))
        )
        packed = with_text_columns(
            landmark_examples, "text", _pack_presence, "bits binary"
        )
        landmarks = sorted({bytes(row.bits) for row in packed.select("bits").collect()})
        sums = _normal_equations(examples, landmarks, languages)
    landmark_presence = _unpack_presence(landmarks)
    gram, moments = np.hsplit(sums, [len(landmark_presence)])
    coefficients = np.linalg.lstsq(
        gram + ridge * compute_kernel(landmark_presence, landmark_presence),
        moments,
        rcond=1e-12,
    )[0]
    weights = np.zeros((_N_FEATURES, len(languages)))
    for presence, contribution in zip(
        landmark_presence, coefficients / _norms(landmark_presence), strict=True
    ):
        weights[presence] += contribution
    return LanguageModel(languages, weights)


def filter_identified_documents(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "lang",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows whose text contains letters and scores at least `min_score` in a labelled language.

    Rows are returned unchanged; a row's own label may be null or differ from the prediction. If no
    row has a label, all texts that contain letters are kept.
    """
    model = fit_languages(documents, key, text, label)
    if not model.weights.any():
        return documents.where(sanitize_text(text).rlike(r"\p{L}"))
    predictions = model.predict(
        documents.select(struct("*").alias("row")), col("row")[text]
    )
    is_identified = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return predictions.where(is_identified).select("row.*")
