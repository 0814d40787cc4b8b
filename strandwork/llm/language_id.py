"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1, derived from its code point. A trigram vector
binds its letter vectors by rotating each by its position and multiplying them. A profile is a sum
of trigram vectors, weighted by the square root of their counts so that repeated words do not
dominate. A language's prototype is the profile of all its training texts, and a document is
assigned the language whose prototype has the highest cosine similarity to its profile.

Cosine similarity increases with text length, so texts are filtered on *fit*: the ratio of observed
to expected similarity for a text of that length sampled from the language's trigram distribution.

Letters are lower-cased, and any sequence of non-letters is treated as a single word boundary.

Edge cases: a text that is null or has no letters is labelled ``und`` with score 0, as is every text
if no languages were learned. Training ignores rows with a null ``lang``. Ties between languages are
broken by code-point order. Each input row produces one output row.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, sqrt

from strandwork.llm.corpus import Shared, map_texts, apply_text_udf, sanitize_text
from strandwork.llm.hashing import GOLDEN_RATIO_64, mix64
from strandwork.llm.text_arrays import TextArray, factorize, offsets_to_group_ids
from strandwork.plans.batches import sum_arrays
from strandwork.plans.joins import with_group_totals
from strandwork.plans.partitions import ensure_parallelism
from strandwork.plans.scratch import materialize

UNDETERMINED = "und"
DIMENSIONS = 2048
# Prototypes are broadcast, so their number is capped. At this limit they take 32 MB.
MAX_LANGUAGES = 4096
# The cosine similarity of unrelated profiles has mean 0 and standard deviation
# 1 / sqrt(dimensions). A match must exceed this many standard deviations.
NOISE_DEVIATIONS = 3
# Apply the noise check only where it is reliable: the expected similarity must be at least this
# multiple of the noise level.
NOISE_MARGIN = 2
MIN_FIT = 0.4
# Text lengths, in trigrams, at which the expected similarity is precomputed.
LENGTH_GRID = tuple(4**power for power in range(12))

_CODE_BITS = 21
_CODE_MASK = (1 << _CODE_BITS) - 1
# Limit the trigrams and documents per matrix multiplication to bound task memory.
_TRIGRAM_BLOCK = 1024
_DOCUMENT_BLOCK = 1024


@dataclass(frozen=True)
class LanguageProfiles:
    """Languages in code-point order, with unit prototypes and ``expected`` cosine similarities.

    ``letters`` holds the code points of all letters seen in training.
    """

    languages: list[str]
    prototypes: np.ndarray
    expected: np.ndarray
    letters: np.ndarray

    @property
    def noise_level(self) -> float:
        """The cosine similarity at or below which a match is indistinguishable from noise."""
        return NOISE_DEVIATIONS / self.prototypes.shape[1] ** 0.5

    def predict(self, texts: pa.ChunkedArray) -> pa.StructArray:
        """Return ``lang_pred``, ``score``, ``fit`` and an ``is_noise`` flag for each text."""
        lang_ids, (scores, fits) = np.full(len(texts), len(self.languages)), np.zeros(
            (2, len(texts))
        )
        is_noise = np.ones(len(texts), bool)
        if self.languages:
            text_ids, trigrams = _extract_trigrams(texts)
            profiles = _build_profile_vectors(
                *_count_trigrams(text_ids, trigrams),
                (len(texts), self.prototypes.shape[1]),
            )
            lengths = np.bincount(text_ids, minlength=len(texts))
            non_empty = np.flatnonzero(lengths)
            cosines = _normalize_rows(profiles[non_empty]) @ self.prototypes.T
            lang_ids[non_empty], scores[non_empty] = cosines.argmax(
                axis=1
            ), cosines.max(axis=1).clip(0, 1)
            expected = [
                np.interp(lengths[i], LENGTH_GRID, self.expected[lang_ids[i]])
                for i in non_empty
            ]
            fits[non_empty] = scores[non_empty] / expected
            is_noise = scores <= self.noise_level
            too_short = np.zeros(len(texts), bool)
            too_short[non_empty] = np.less(expected, NOISE_MARGIN * self.noise_level)
            short_indices = np.flatnonzero(too_short[text_ids])
            in_alphabet = np.isin(
                trigrams[short_indices] >> _CODE_BITS & _CODE_MASK, self.letters
            )
            is_noise[text_ids[short_indices[in_alphabet]]] = False
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_ids)
        fields = ["lang_pred", "score", "fit", "is_noise"]
        return pa.StructArray.from_arrays([labels, scores, fits, is_noise], fields)


def learn_profiles(
    examples: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageProfiles:
    """Train prototypes on examples (``text``, ``lang``), aggregating trigram counts in Spark."""
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")

    def count_language_trigrams(chunk: pa.Table) -> pa.Table:
        languages = pc.dictionary_encode(chunk["lang"].combine_chunks())
        text_ids, trigrams = _extract_trigrams(chunk["text"])
        rows, columns, counts, vocabulary = _count_trigrams(
            languages.indices.to_numpy()[text_ids], trigrams
        )
        labels = languages.dictionary.take(rows)
        return pa.table(
            {"lang": labels, "trigram": vocabulary[columns], "count": counts}
        )

    labelled = examples.filter(col("lang").isNotNull())
    trigram_counts = materialize(
        map_texts(
            labelled,
            count_language_trigrams,
            "lang string, trigram bigint, count bigint",
            "lang",
        )
        .groupBy("lang", "trigram")
        .agg(F.sum("count").alias("count"))
    )
    expected = _expected_cosines(trigram_counts)
    languages = sorted(expected)
    shape = (len(languages), dimensions)

    def build_partial_profiles(batch: pa.Table) -> np.ndarray:
        batch = batch.sort_by("trigram")
        vocabulary, columns = factorize(batch["trigram"].to_numpy())
        rows = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        return _build_profile_vectors(
            rows, columns, batch["count"].to_numpy(), vocabulary, shape
        )

    prototypes = _normalize_rows(
        sum_arrays(trigram_counts, build_partial_profiles, shape)
    )
    middle_letter = shiftright("trigram", _CODE_BITS).bitwiseAND(_CODE_MASK)
    letters = (
        trigram_counts.select(middle_letter.alias("letter"))
        .distinct()
        .toArrow()["letter"]
        .to_numpy()
    )
    cosines = np.array([expected[lang] for lang in languages])
    return LanguageProfiles(languages, prototypes, cosines, letters)


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (the highest cosine similarity) and ``fit``."""
    texts = ensure_parallelism(documents.select("doc_id", "text"))
    return texts.select(
        "doc_id", _predict_language(texts, profiles).alias("found")
    ).select("doc_id", "found.lang_pred", "found.score", "found.fit")


def filter_known_languages(
    documents: DataFrame, profiles: LanguageProfiles, min_fit: float = MIN_FIT
) -> DataFrame:
    """Return, unchanged, the documents whose fit to a learned language is at least ``min_fit``.

    The score must also exceed the noise level, unless the document is too short for even clean
    text to do so reliably. This exemption requires at least one letter seen in training.

    If no languages were learned, only documents without any letters are dropped.
    """
    if not profiles.languages:
        return documents.filter(sanitize_text().rlike(r"\p{L}"))
    prediction = _predict_language(documents, profiles)
    return documents.filter(~prediction["is_noise"] & (prediction["fit"] >= min_fit))


def trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode each trigram as a row of +1 and -1 values.

    Vectors are bit-packed internally, so multiplication is XOR and rotation is in 64-bit steps.
    """
    lanes = np.arange(dimensions // 64, dtype=np.uint64)
    packed = np.zeros((len(trigrams), len(lanes)), np.uint64)
    for position in range(3):
        letters = (
            trigrams.view(np.uint64) >> _CODE_BITS * position & (1 << _CODE_BITS) - 1
        )
        packed ^= mix64(
            ((letters[:, None] + 1) << 32 | np.roll(lanes, position)) * GOLDEN_RATIO_64
        )
    return (1 - 2 * np.unpackbits(packed.view(np.uint8), axis=1).view(np.int8)).astype(
        np.float32
    )


def _expected_cosines(trigram_counts: DataFrame) -> dict[str, list[float]]:
    """Estimate the expected cosine similarity per language at each length in ``LENGTH_GRID``.

    The expected square root of a count with mean m is approximated as m / sqrt(1 + m).
    """
    freq = col("count") / col("total")
    cosines = (F.sum(freq * sqrt(freq / (freq + 1 / length))) for length in LENGTH_GRID)
    with_totals = with_group_totals(trigram_counts, ["lang"], total=F.sum("count"))
    expected = dict(
        with_totals.groupBy("lang").agg(F.array(*cosines)).take(MAX_LANGUAGES + 1)
    )
    if len(expected) > MAX_LANGUAGES:
        raise ValueError(f"The examples name more than {MAX_LANGUAGES} languages")
    return expected


def _predict_language(documents: DataFrame, profiles: LanguageProfiles) -> Column:
    broadcast_profiles = Shared(documents.sparkSession, profiles)

    def predict(texts: pa.ChunkedArray) -> pa.Array:
        blocks = (
            texts.slice(i, _DOCUMENT_BLOCK)
            for i in range(0, len(texts), _DOCUMENT_BLOCK)
        )
        return pa.concat_arrays(
            [broadcast_profiles.value.predict(block) for block in blocks]
        )

    schema = "lang_pred string, score double, fit double, is_noise boolean"
    return apply_text_udf(documents.sparkSession, predict, schema)


def _extract_trigrams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each letter's text index and the packed code points of the trigram centred on it."""
    array = TextArray(texts, lower=True)
    codes = array.classify(
        lambda character: ord(character) * character.isalpha(), np.int32
    )
    is_continuation = array.data & 0xC0 == 0x80
    offsets = array.bounds - np.searchsorted(
        np.flatnonzero(is_continuation), array.bounds
    )
    # Pad each text with a separator so that trigrams never span two texts.
    codes = np.insert(codes[~is_continuation], offsets, 0).astype(np.int64)
    letter_indices = np.flatnonzero(codes[1:-1])
    trigrams = codes[:-2] << 2 * _CODE_BITS | codes[1:-1] << _CODE_BITS | codes[2:]
    return (
        offsets_to_group_ids(
            np.searchsorted(letter_indices, offsets + np.arange(len(offsets)))
        ),
        trigrams[letter_indices],
    )


def _count_trigrams(rows: np.ndarray, trigrams: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return a column-sorted COO matrix (rows, columns, counts) and each column's trigram."""
    vocabulary, columns = factorize(trigrams)
    cells, counts = np.unique(columns.astype(np.int64) << 32 | rows, return_counts=True)
    return cells & 0xFFFFFFFF, cells >> 32, counts, vocabulary


def _build_profile_vectors(
    rows: np.ndarray,
    columns: np.ndarray,
    counts: np.ndarray,
    trigrams: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Build a profile vector for each row of a sparse trigram count matrix.

    Weights are quantised to sixteenths to minimise sensitivity to summation order.
    """
    weights = np.rint(16 * np.sqrt(counts))
    profiles = np.zeros(shape, np.float32)
    for start in range(0, len(trigrams), _TRIGRAM_BLOCK):
        vectors = trigram_vectors(trigrams[start : start + _TRIGRAM_BLOCK], shape[1])
        cells = slice(*np.searchsorted(columns, [start, start + _TRIGRAM_BLOCK]))
        block = np.zeros((shape[0], len(vectors)), np.float32)
        block[rows[cells], columns[cells] - start] = weights[cells]
        profiles += block @ vectors
    return profiles


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)
