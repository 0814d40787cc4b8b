"""Score documents by masked pseudo-likelihood (Salazar et al., 2020).

Each word is masked in turn and predicted from its left and right context; a document's score is
the sum of these conditional log-probabilities. The prediction is class-factored: a window network
predicts the word's frequency class, and the word's corpus count gives its within-class
probability. The most frequent words are broadcast with their probabilities. Out-of-vocabulary
(OOV) words form the last class, and their counts are joined from a materialized table. Words
absent from the corpus get a count of 1.

Both counting and training use every word in the corpus. Training hashes the documents into splits.
For each split, every task trains a model replica on its own partition, and Spark averages the
replicas' parameters, weighted by word count.

Edge cases: text that is null or has no words scores 0, with null mean and perplexity. Duplicate
rows each contribute to training and are each scored. A model trained on an empty corpus assigns
every word probability 1.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exp,
    expr,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from strandwork.llm.corpus import CHUNK_BYTES, Shared, map_texts, sanitize_text
from strandwork.llm.hashing import MISSING, HashTable
from strandwork.llm.text_arrays import (
    TextArray,
    factorize,
    group_sums,
    offsets_to_group_ids,
)
from strandwork.llm.window_network import (
    NO_TARGET,
    NetworkShape,
    RmsProp,
    WindowNetwork,
)
from strandwork.plans.batches import iter_chunks
from strandwork.plans.scratch import materialize, store

# Maximum number of words to broadcast (10 MB). Counts for the remaining words stay in a table.
VOCABULARY_SIZE = 1 << 18
# Exclude words seen only once from the vocabulary so the network learns the OOV probability.
MIN_COUNT = 2
TRAINING_SPLITS = 3
LEARNING_RATE = 0.01
BATCH_WORDS = 2048
RUN_WORDS = 28


class Stream(NamedTuple):
    """The input ID and target class at each position of a token sequence."""

    inputs: np.ndarray
    targets: np.ndarray
    radius: int

    def batches(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches whose inputs overlap so each target appears once with its full context."""
        for start in range(self.radius, len(self.inputs) - self.radius, BATCH_WORDS):
            end = min(start + BATCH_WORDS, len(self.inputs) - self.radius)
            yield self.inputs[start - self.radius : end + self.radius], self.targets[
                start:end
            ]

    def shuffled(self, rng: np.random.Generator) -> "Stream":
        """Shuffle short segments so batches mix documents, preserving each target's context."""
        starts = rng.permutation(np.arange(0, len(self.inputs), RUN_WORDS))
        positions = starts[:, None] + np.arange(-self.radius, RUN_WORDS + self.radius)
        targets = self.targets.take(positions, mode="clip")
        targets[:, : self.radius] = targets[:, -self.radius :] = NO_TARGET
        return Stream(
            self.inputs.take(positions, mode="clip").ravel(),
            targets.ravel(),
            self.radius,
        )


class EncodedDocuments(NamedTuple):
    """Padded, concatenated documents. ``places`` holds the word positions in the stream."""

    stream: Stream
    places: np.ndarray
    log_shares: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    is_rare: np.ndarray

    def rare_words(self) -> pa.ListArray:
        """Return each distinct OOV ``word`` and its occurrence count (``uses``) per text."""
        unique_words, word_ids = factorize(self.words[self.is_rare].view(np.int64))
        text_ids = offsets_to_group_ids(self.bounds)[self.is_rare]
        keys, counts = np.unique(text_ids << 32 | word_ids, return_counts=True)
        entries = pa.StructArray.from_arrays(
            [unique_words[keys & 0xFFFFFFFF], counts], ["word", "uses"]
        )
        offsets = np.searchsorted(keys >> 32, np.arange(len(self.bounds)))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), entries)


class Vocabulary:
    """Frequency-ranked words in classes of roughly equal mass. The last class holds OOV words."""

    def __init__(
        self, words: np.ndarray, counts: np.ndarray, oov_count: int, shape: NetworkShape
    ):
        self._shape = shape
        self._ranks = HashTable(words, np.arange(len(words)))
        self._classes = np.append(
            _equal_mass_classes(counts, shape.classes - 1), shape.classes - 1
        )
        class_totals = np.bincount(
            self._classes, np.append(counts, oov_count + 1), shape.classes
        )
        self._log_shares = np.log(np.append(counts, 1) / class_totals[self._classes])
        self.class_shares = np.maximum(class_totals / class_totals.sum(), 1e-12)

    def encode(self, texts: pa.ChunkedArray) -> EncodedDocuments:
        """Encode texts as input IDs and target classes.

        ID 0 is padding. Half of the remaining IDs are reserved for the most frequent words; the
        rest are hash buckets shared by all other words.
        """
        text_array = TextArray(texts)
        spans = text_array.words()
        words = text_array.hashes(spans)
        ranks = self._ranks.get(words)
        n_buckets = self._shape.inputs // 2
        radius = self._shape.radius
        has_own_id = (ranks != MISSING) & (ranks < n_buckets - 1)

        positions = np.arange(len(words)) + radius * (
            offsets_to_group_ids(spans.bounds) + 1
        )
        inputs = np.zeros(len(words) + radius * (len(texts) + 1), np.int64)
        targets = np.full(len(inputs), NO_TARGET)
        inputs[positions] = np.where(
            has_own_id, ranks + 1, n_buckets + words.view(np.int64) % n_buckets
        )
        targets[positions] = self._classes[ranks]
        stream = Stream(inputs, targets, radius)
        log_shares = self._log_shares[ranks]
        return EncodedDocuments(
            stream, positions, log_shares, spans.bounds, words, ranks == MISSING
        )


@dataclass(frozen=True)
class MaskedModel:
    """A vocabulary and the weights of a network trained with it.

    ``counts`` holds the ``count`` of each ``word`` seen more than once, or is None if all such
    words are in the vocabulary.
    """

    vocabulary: Vocabulary
    shape: NetworkShape
    weights: np.ndarray
    counts: DataFrame | None

    def word_scores(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts' ``encoded_scores`` and the offsets delimiting each text's words."""
        encoded = self.vocabulary.encode(texts)
        return self.encoded_scores(encoded), encoded.bounds

    def encoded_scores(self, encoded: EncodedDocuments) -> np.ndarray:
        """Return each word's log-probability given its context.

        OOV words are scored with a count of 1; ``score_documents`` applies their corpus counts.
        """
        network = WindowNetwork(self.shape, self.weights)
        batch_log_probs = (
            network.log_probabilities(*batch) for batch in encoded.stream.batches()
        )
        class_log_probs = np.concatenate(
            [np.zeros(self.shape.radius), *batch_log_probs]
        )
        return class_log_probs[encoded.places] + encoded.log_shares


def train_masked_model(
    documents: DataFrame,
    shape: NetworkShape | None = None,
    vocabulary_size: int = VOCABULARY_SIZE,
    portions: int = TRAINING_SPLITS,
    epochs: int = 1,
    seed: int = 0,
) -> MaskedModel:
    """Build a vocabulary from all documents, then train on each document once per epoch."""
    shape = shape or NetworkShape()
    vocabulary, counts = _build_vocabulary(documents, vocabulary_size, shape)
    broadcast_vocab = Shared(documents.sparkSession, vocabulary)
    weights = shape.initial_weights(vocabulary.class_shares, seed)
    for step in range(epochs * portions):
        epoch, split_index = divmod(step, portions)
        in_split = (
            pmod(xxhash64("doc_id", lit(seed + epoch)), lit(portions)) == split_index
        )
        learning_rate = LEARNING_RATE * (1 - step / (epochs * portions))
        weights = _train_and_average_replicas(
            documents.filter(in_split), broadcast_vocab, shape, weights, learning_rate
        )
    broadcast_vocab.release()
    return MaskedModel(vocabulary, shape, weights, counts)


def score_documents(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Compute each document's pseudo-log-likelihood.

    Returns ``doc_id``, ``n_tokens``, ``log_likelihood``, ``mean_log_likelihood`` and
    ``perplexity``.
    """
    broadcast_model = Shared(documents.sparkSession, replace(model, counts=None))
    needs_counts = model.counts is not None

    def score_chunk(chunk: pa.Table) -> pa.Table:
        encoded = broadcast_model.value.vocabulary.encode(chunk["text"])
        scores = broadcast_model.value.encoded_scores(encoded)
        offsets = encoded.bounds
        totals = {
            "n_tokens": np.diff(offsets),
            "log_likelihood": group_sums(scores, offsets),
        }
        oov_columns = {"rare": encoded.rare_words()} if needs_counts else {}
        return pa.table({"doc_id": chunk["doc_id"], **totals, **oov_columns})

    schema = "doc_id bigint, n_tokens bigint, log_likelihood double"
    if needs_counts:
        schema += ", rare array<struct<word: bigint, uses: bigint>>"
    mean = try_divide("log_likelihood", "n_tokens")
    scored = map_texts(
        documents, score_chunk, schema, documents["doc_id"].cast("bigint")
    )
    if needs_counts:
        scored = _adjust_rare_word_scores(scored, model.counts)
    return scored.withColumns({"mean_log_likelihood": mean, "perplexity": exp(-mean)})


def _adjust_rare_word_scores(scored: DataFrame, counts: DataFrame) -> DataFrame:
    """Rescale each ``rare`` word's within-class probability from 1 / total to count / total."""
    # Document IDs may be null or duplicated, so add a surrogate key; materializing keeps it stable.
    keyed = materialize(scored.withColumn("row_no", monotonically_increasing_id()))
    # Use sort-merge joins because both sides of each join grow with the corpus.
    adjustments = (
        keyed.select("row_no", inline("rare"))
        .join(counts.hint("merge"), "word")
        .groupBy("row_no")
        .agg(F.sum(col("uses") * log("count")).alias("gain"))
    )
    adjusted_score = col("log_likelihood") + coalesce("gain", lit(0.0))
    return keyed.join(adjustments.hint("merge"), "row_no", "left").select(
        "doc_id", "n_tokens", adjusted_score.alias("log_likelihood")
    )


def _build_vocabulary(
    documents: DataFrame, size: int, shape: NetworkShape
) -> tuple[Vocabulary, DataFrame | None]:
    def count_words(chunk: pa.Table) -> pa.Table:
        text_array = TextArray(chunk["text"])
        words, counts = np.unique(
            text_array.hashes(text_array.words()), return_counts=True
        )
        return pa.table({"word": words.view(np.int64), "count": counts})

    partial_counts = map_texts(documents, count_words, "word bigint, count bigint")
    totals = store(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        all=F.sum("count"),
    )
    # Find the count cutoff first so the top-k sort collects only qualifying words.
    # A corpus of n words has at most sqrt(2 n) distinct counts.
    histogram = totals.rows.groupBy("count").agg(count("*").alias("words")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    cutoffs = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) >= size
    ]
    candidates = totals.rows.filter(col("count") >= int(cutoffs.max(initial=MIN_COUNT)))
    top_words = candidates.orderBy(desc("count"), "word").limit(size).toArrow()
    counts = top_words["count"].to_numpy()
    oov_count = (totals.metrics["all"] or 0) - counts.sum()
    vocabulary = Vocabulary(
        top_words["word"].to_numpy().view(np.uint64), counts, oov_count, shape
    )
    has_repeated_oov = oov_count > totals.row_count - len(counts)
    return vocabulary, (
        totals.rows.filter(col("count") > 1) if has_repeated_oov else None
    )


def _equal_mass_classes(counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Bin descending counts into classes, each taking an equal share of the remaining mass."""
    prefix_sums = np.cumulative_sum(counts, include_initial=True)
    class_ids = np.zeros(len(counts), np.int64)
    start = 0
    for class_id in range(n_classes):
        target_mass = (prefix_sums[-1] - prefix_sums[start]) / (n_classes - class_id)
        class_ids[start:] = class_id
        start = min(
            len(counts),
            int(np.searchsorted(prefix_sums, prefix_sums[start] + target_mass)),
        )
    return class_ids


def _train_and_average_replicas(
    documents: DataFrame,
    vocabulary: Shared[Vocabulary],
    shape: NetworkShape,
    weights: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(shape, weights)
        optimizer = RmsProp(network, learning_rate)
        n_words = 0
        for chunk in iter_chunks(batches, size=CHUNK_BYTES):
            encoded = vocabulary.value.encode(chunk["text"])
            n_words += len(encoded.places)
            for inputs, targets in encoded.stream.shuffled(
                np.random.default_rng(n_words)
            ).batches():
                optimizer.step(network.gradient(inputs, targets))
        if n_words:
            indices = np.arange(shape.size, dtype=np.int32)
            words_seen = np.full(shape.size, n_words)
            yield pa.record_batch(
                {"cell": indices, "weight": network.weights, "words": words_seen}
            )

    averages = (
        documents.select(sanitize_text().alias("text"))
        .mapInArrow(train_partition, "cell int, weight float, words bigint")
        .groupBy("cell")
        .agg(expr("sum(double(weight) * words) / sum(words) AS weight"))
        .toArrow()
    )
    new_weights = weights.copy()
    new_weights[averages["cell"].to_numpy()] = averages["weight"].to_numpy()
    return new_weights
