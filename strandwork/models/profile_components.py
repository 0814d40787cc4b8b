"""Principal component analysis (PCA) of sample k-mer profiles using subspace iteration.

Neither the profiles nor their covariance matrix are collected. Each iteration multiplies the
covariance by a few dozen basis vectors within the tasks that hold the profiles.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strandwork.models import RESULT_DIGITS
from strandwork.operators.kmer_counts import count_codes
from strandwork.operators.kmers import build_kmer_profiles
from strandwork.operators.samples import with_sample_uuid
from strandwork.plans.batches import as_matrix, map_chunks, sum_arrays
from strandwork.plans.scratch import store
from strandwork.study import Study, StudySource

# Extra basis vectors used to speed up convergence.
NUM_OVERSAMPLES = 48
MAX_PASSES = 300
TOLERANCE = 1e-7
# Absolute and relative thresholds below which a sum of squared deviations is rounding noise.
NOISE_FLOOR, NOISE_SHARE = 1e-24, 1e-12


def compute_kmer_profile_pca(
    spark: SparkSession, study: StudySource, *, k: int = 6, components: int = 3
) -> DataFrame:
    """Project the samples onto the top principal components of their centred k-mer profiles.

    Zero-variance components are omitted. Each component's sign is chosen so that its
    largest-magnitude loading is positive. Raises ``RuntimeError`` if the solver does not converge.
    """
    study = Study.of(spark, study)
    counts = count_codes(study.reads(), k, "sample_key", "forward")
    profiles_by_key = build_kmer_profiles(counts, k, ["sample_key"])
    profile_table = store(with_sample_uuid(profiles_by_key, study.read_samples()))
    profiles = profile_table.rows.select("frequencies")
    sums = sum_arrays(
        profiles, lambda batch: as_matrix(batch, "frequencies").sum(axis=0), (4**k,)
    )
    mean = sums / max(profile_table.row_count, 1)
    axes, variance_ratios = _compute_principal_axes(profiles, mean, components)

    def project(batch: pa.Table) -> pa.Table:
        scores = (as_matrix(batch, "frequencies") - mean) @ axes
        sample_idx, component_idx = np.indices(scores.shape, np.int32).reshape(2, -1)
        return pa.table(
            {
                "sample_uuid": batch["sample_uuid"].take(sample_idx),
                "component": component_idx + 1,
                "score": scores.ravel().round(RESULT_DIGITS + 4),
                "variance_share": variance_ratios[component_idx].round(
                    RESULT_DIGITS + 2
                ),
            }
        )

    schema = "sample_uuid string, component int, score double, variance_share double"
    return map_chunks(profile_table.rows, project, schema)


def _compute_principal_axes(
    profiles: DataFrame, mean: np.ndarray, components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return unit axes as columns, by descending variance, and their explained variance ratios."""
    subspace_dim = min(components + NUM_OVERSAMPLES, len(mean))
    product = np.random.default_rng(0).standard_normal((len(mean), subspace_dim))
    for _ in range(MAX_PASSES):
        basis = np.linalg.qr(product).Q
        product, trace = _multiply_scatter_matrix(profiles, mean, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        top_idx = np.flatnonzero(eigenvalues > max(NOISE_FLOOR, NOISE_SHARE * trace))[
            ::-1
        ]
        eigenvalues = eigenvalues[top_idx[:components]]
        eigenvectors = eigenvectors[:, top_idx[:components]]
        axes = basis @ eigenvectors
        residuals = np.linalg.norm(product @ eigenvectors - axes * eigenvalues, axis=0)
        if (residuals <= TOLERANCE * eigenvalues + NOISE_SHARE * trace).all():
            break
    else:
        raise RuntimeError(
            f"Principal components had not converged after {MAX_PASSES} passes"
        )
    max_loading_idx = np.abs(axes).round(RESULT_DIGITS).argmax(axis=0)
    signs = np.sign(axes[max_loading_idx, np.arange(len(eigenvalues))])
    return axes * signs, eigenvalues / max(trace, NOISE_FLOOR)


def _multiply_scatter_matrix(
    profiles: DataFrame, mean: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the profiles' scatter matrix multiplied by ``basis``, and the scatter matrix trace."""

    def compute_partial_sums(batch: pa.Table) -> np.ndarray:
        centred = as_matrix(batch, "frequencies") - mean
        return np.append(centred.T @ (centred @ basis), np.square(centred).sum())

    sums = sum_arrays(profiles, compute_partial_sums, (basis.size + 1,))
    return sums[:-1].reshape(basis.shape), sums[-1]
