"""Genome segmentation into recurring states of annotation, coverage and base composition.

Each window has binary *marks*: one per overlapping annotation track, plus those in
``SIGNAL_MARKS``. A hidden Markov model is fitted to them by expectation-maximisation (EM).
Chromosomes are split into fixed-length segments, which are the unit of parallelism. Only one small
matrix per segment is grouped by chromosome, and results are independent of the segment length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_position,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    explode,
    get,
    least,
    lit,
    sequence,
    size,
    sort_array,
    when,
    zeroifnull,
)

from strandwork.functions.arithmetic import div
from strandwork.functions.intervals import midpoint, window_start
from strandwork.functions.vectors import sparse_vector
from strandwork.models import RESULT_DIGITS
from strandwork.models.hidden_markov import (
    HiddenMarkovModel,
    Segments,
    BoundaryMessages,
)
from strandwork.operators.bed import REGION_COLUMNS
from strandwork.operators.genome import compute_window_composition
from strandwork.operators.intervals import disjoint_intervals, merge_intervals
from strandwork.plans.batches import as_arrays, as_matrix, map_chunks, sum_arrays
from strandwork.plans.names import distinct_names
from strandwork.plans.scratch import materialize, store
from strandwork.sinks.tables import write_table
from strandwork.study import Study, StudySource

SIGNAL_MARKS = ("high_coverage", "low_coverage", "gc_rich", "repeat", "gap")
GC_RICH_THRESHOLD = 0.5
WINDOWS_PER_STRETCH = 256
SEGMENTS_PER_BATCH = 256
# EM converges when a pass improves the log-likelihood per window by no more than this.
MIN_GAIN = 0.005
WINDOW_KEYS = ["chrom", "window_start"]


def learn_genome_states(
    spark: SparkSession,
    study: StudySource,
    output: str | None = None,
    *,
    states: int = 6,
    window_size: int = 200,
    max_passes: int = 200,
) -> DataFrame:
    """Learn the genome's hidden states and split each chromosome into maximal runs of one state.

    ``state_marks`` lists the marks present in most of the state's windows, and ``confidence`` is the
    mean posterior probability of the state over the run. If ``output`` is set, the model is written
    there as a table. Raises ``RuntimeError`` if EM does not converge within ``max_passes``.
    """
    windows, marks = _build_marked_windows(Study.of(spark, study), window_size)
    segments_df = materialize(_group_into_segments(windows, window_size))
    model = _fit_hmm(
        segments_df, _initialize_model(windows, states, len(marks)), max_passes
    )

    labels = ["+".join(np.array(marks)[row > 0.5]) or "none" for row in model.emissions]
    if output is not None:
        write_table(
            spark.createDataFrame(_build_state_summary(model, marks, labels)), output
        )
    window_states = _assign_states(
        _with_boundary_messages(segments_df, model), model, window_size
    )
    runs = merge_intervals(
        window_states,
        ["chrom", "state_no"],
        touching=True,
        window_count=F.sum,
        posterior=F.sum,
    )
    return runs.select(
        *REGION_COLUMNS,
        "state_no",
        get(lit(labels), "state_no").alias("state_marks"),
        "window_count",
        F.round(col("posterior") / col("window_count"), RESULT_DIGITS - 2).alias(
            "confidence"
        ),
    )


def _build_marked_windows(
    study: Study, window_size: int
) -> tuple[DataFrame, list[str]]:
    """Return all windows with their ``end_pos`` and ``marks`` indices, and the list of mark names."""
    features = materialize(
        study.genome.with_length(study.features())
        .filter("start_pos <= chrom_length")
        .select(
            "track",
            "chrom",
            "start_pos",
            least("end_pos", "chrom_length").alias("end_pos"),
        )
    )
    tracks = distinct_names(features, "track")
    track_no = array_position(lit(tracks).cast("array<string>"), col("track"))
    overlapping_windows = sequence(
        window_start("start_pos", window_size), "end_pos", lit(window_size)
    )
    annotations = (
        disjoint_intervals(features, ["track", "chrom"])
        .withColumn("window_start", explode(overlapping_windows))
        .groupBy(*WINDOW_KEYS)
        .agg(
            collect_set(track_no.cast("int") + len(SIGNAL_MARKS) - 1).alias(
                "track_marks"
            )
        )
    )
    midpoint_window = window_start(midpoint(), window_size).alias("window_start")
    coverage = study.fragments().groupBy("chrom", midpoint_window).count()
    # Force sort-merge joins: both have a row per window, however small Spark's file-based estimate.
    window_stats = store(
        compute_window_composition(study.genome, window_size)
        .join(annotations.hint("merge"), WINDOW_KEYS, "left")
        .join(coverage.hint("merge"), WINDOW_KEYS, "left")
        .fillna(0),
        mean_count=zeroifnull(avg("count")),
    )
    track_marks = sort_array(coalesce("track_marks", array()))
    marks = concat(_signal_marks(window_stats.metrics["mean_count"]), track_marks)
    end_pos = col("window_start") + col("base_count") - 1
    windows = window_stats.rows.select(
        *WINDOW_KEYS, end_pos.alias("end_pos"), marks.alias("marks")
    )
    return windows, [*SIGNAL_MARKS, *tracks]


def _signal_marks(mean_count: float) -> Column:
    conditions = {
        "high_coverage": col("count") > 2 * mean_count,
        "low_coverage": col("count") < mean_count / 4,
        "gc_rich": col("gc_share") > GC_RICH_THRESHOLD,
        "repeat": 2 * col("masked_count") > col("base_count"),
        "gap": 2 * col("unknown_count") > col("base_count"),
    }
    mark_indices = (
        when(conditions[name], index) for index, name in enumerate(SIGNAL_MARKS)
    )
    return array_compact(array(*mark_indices))


def _group_into_segments(windows: DataFrame, window_size: int) -> DataFrame:
    """Collect consecutive windows' ``marks`` into one array per segment, starting at ``first_no``."""
    window_no = div(col("window_start") - 1, window_size)
    return windows.groupBy(
        "chrom", div(window_no, WINDOWS_PER_STRETCH).alias("stretch_no")
    ).agg(
        F.min(window_no).alias("first_no"),
        F.max("end_pos").alias("last_position"),
        sparse_vector(window_no, "marks")["value"].alias("marks"),
    )


def _iter_segment_batches(
    batch: pa.Table, model: HiddenMarkovModel
) -> Iterator[tuple[pa.Table, Segments]]:
    """Yield up to ``SEGMENTS_PER_BATCH`` rows at a time, with their marks as a dense array."""
    for start in range(0, batch.num_rows, SEGMENTS_PER_BATCH):
        rows = batch[start : start + SEGMENTS_PER_BATCH]
        lengths = pc.list_value_length(rows["marks"]).to_numpy()
        is_observed = np.arange(lengths.max()) < lengths[:, None]
        windows = pc.list_flatten(rows["marks"])
        positions = np.repeat(
            np.flatnonzero(is_observed), pc.list_value_length(windows).to_numpy()
        )
        marks = np.zeros((is_observed.size, model.emissions.shape[1]), bool)
        marks[positions, pc.list_flatten(windows).to_numpy()] = True
        yield rows, Segments(marks.reshape(*is_observed.shape, -1), is_observed)


def _initialize_model(
    windows: DataFrame, states: int, num_marks: int
) -> HiddenMarkovModel:
    """Seed each state with a frequent mark pattern, far in Hamming distance from earlier seeds."""
    patterns = materialize(windows.groupBy("marks").count())
    seeds = np.zeros((states, num_marks))
    min_distance = lit(num_marks)
    for seed in seeds:
        best = patterns.orderBy(desc(col("count") * min_distance**3), "marks").first()
        marks = best.marks if best else []
        seed[marks] = 1
        num_shared = size(array_intersect("marks", lit(marks).cast("array<int>")))
        min_distance = least(min_distance, size("marks") + len(marks) - 2 * num_shared)
    uniform = np.full(states, 1 / states)
    sticky_transitions = 0.8 * np.eye(states) + 0.2 * uniform
    return HiddenMarkovModel(uniform, sticky_transitions, 0.05 + 0.9 * seeds)


def _fit_hmm(
    segments_df: DataFrame, model: HiddenMarkovModel, max_passes: int
) -> HiddenMarkovModel:
    prev_log_likelihood = -np.inf
    for _ in range(max_passes):
        counts = _expected_counts(_with_boundary_messages(segments_df, model), model)
        model = HiddenMarkovModel.from_counts(counts)
        window_count, log_likelihood = counts[:, -2:].sum(axis=0)
        if log_likelihood - prev_log_likelihood <= MIN_GAIN * window_count:
            return model
        prev_log_likelihood = log_likelihood
    raise RuntimeError(
        f"The genome's states had not converged after {max_passes} passes"
    )


def _with_boundary_messages(
    segments_df: DataFrame, model: HiddenMarkovModel
) -> DataFrame:
    """Add forward (``prior``) and backward (``onward``) messages from the rest of the chromosome."""
    states = len(model.initial)
    keys = ["chrom", "stretch_no"]

    def compute_transfers(batch: pa.Table) -> pa.Table:
        matrices = np.concatenate(
            [
                model.transfers(segments)
                for _, segments in _iter_segment_batches(batch, model)
            ]
        )
        flattened = as_arrays(matrices.reshape(batch.num_rows, -1))
        return batch.select(keys).append_column("transfer", flattened)

    def propagate_messages(chromosome: pa.Table) -> pa.Table:
        ordered = chromosome.sort_by("stretch_no")
        messages = model.surroundings(
            as_matrix(ordered, "transfer").reshape(-1, states, states)
        )
        columns = [*ordered.select(keys).columns, *map(as_arrays, messages)]
        return pa.table(columns, names=[*keys, *BoundaryMessages._fields])

    key_schema = "chrom string, stretch_no bigint"
    messages_df = (
        map_chunks(
            segments_df, compute_transfers, f"{key_schema}, transfer array<double>"
        )
        .groupBy("chrom")
        .applyInArrow(
            propagate_messages,
            f"{key_schema}, prior array<double>, onward array<double>",
        )
    )
    # Force a sort-merge join: the marks compress so well that Spark would broadcast them every pass.
    return segments_df.join(messages_df.hint("merge"), keys)


def _get_boundary_messages(rows: pa.Table) -> BoundaryMessages:
    return BoundaryMessages(
        *(as_matrix(rows, name) for name in BoundaryMessages._fields)
    )


def _expected_counts(segments_df: DataFrame, model: HiddenMarkovModel) -> np.ndarray:
    def compute_batch_counts(batch: pa.Table) -> np.ndarray:
        sub_batches = _iter_segment_batches(batch, model)
        return sum(
            model.expected_counts(segments, _get_boundary_messages(rows))
            for rows, segments in sub_batches
        )

    return sum_arrays(segments_df, compute_batch_counts, model.counts_shape)


def _assign_states(
    segments_df: DataFrame, model: HiddenMarkovModel, window_size: int
) -> DataFrame:
    """Assign each window its most probable state by posterior decoding."""

    def decode_segments(rows: pa.Table, segments: Segments) -> pa.Table:
        segment_idx, window_idx = np.nonzero(segments.seen)
        posterior = model.posterior(segments, _get_boundary_messages(rows))[
            segment_idx, window_idx
        ]
        start_pos = (
            rows["first_no"].to_numpy()[segment_idx] + window_idx
        ) * window_size + 1
        last_position = rows["last_position"].to_numpy()[segment_idx]
        return pa.table(
            {
                "chrom": rows["chrom"].take(segment_idx),
                "start_pos": start_pos,
                "end_pos": np.minimum(start_pos + window_size - 1, last_position),
                "state_no": posterior.round(RESULT_DIGITS)
                .argmax(axis=1)
                .astype(np.int32),
                "posterior": posterior.max(axis=1),
            }
        )

    def decode_batch(batch: pa.Table) -> pa.Table:
        return pa.concat_tables(
            decode_segments(*sub_batch)
            for sub_batch in _iter_segment_batches(batch, model)
        )

    schema = (
        "chrom string, start_pos bigint, end_pos bigint, state_no int, posterior double"
    )
    window_states = materialize(map_chunks(segments_df, decode_batch, schema))
    return window_states.withColumn("window_count", lit(1))


def _build_state_summary(
    model: HiddenMarkovModel, marks: list[str], labels: list[str]
) -> pa.Table:
    return pa.table(
        {
            "state_no": np.arange(len(labels), dtype=np.int32),
            "state_marks": labels,
            "genome_share": model.initial,
            "marks": [marks] * len(labels),
            "mark_probabilities": as_arrays(model.emissions),
            "transition_probabilities": as_arrays(model.transitions),
        }
    )
