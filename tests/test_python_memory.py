"""Test that peak Python worker memory does not grow with partition size."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlens.models.imputation import FactorModel
from cohortlens.models.profiles import ColumnScale, LogProfiles
from cohortlens.operators import correlation, dense
from cohortlens.plans.genes import gene_pairs
from cohortlens.plans.learning import unsupervised
from cohortlens.plans.quality import corrections
from cohortlens.plans.scores import jobs as scores

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
JOBS = [
    corrections.quantile_normalize,
    unsupervised.hidden_factor_adjustment,
    unsupervised.patient_subtypes,
    unsupervised.principal_components,
    gene_pairs.gene_correlations,
]


@pytest.fixture
def tall_task(spark):
    """Yield a 16 MB single-partition DataFrame with the Arrow batch size unset."""
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    yield spark.range(0, 5000, 1, 1).selectExpr(
        "array_repeat(double(id), 400) AS values"
    )
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)


@pytest.fixture
def second_session(spark):
    """Yield a second SparkSession, with the Arrow batch size unset in both sessions."""
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    yield spark.newSession()
    # createDataFrame activates its session, so this restores the original active session.
    spark.createDataFrame([], "id int")


@pytest.mark.parametrize("job", JOBS)
def test_job_limits_arrow_batch_size(spark, awkward_dir, tall_task, job):
    job(spark, awkward_dir)
    batch_size_udf = F.arrow_udf(
        lambda batch: pa.repeat(len(batch), len(batch)), "bigint"
    )
    assert tall_task.agg(F.max(batch_size_udf("values"))).first()[0] < 2000


def test_large_user_configured_batches_are_processed_in_slices(spark, tall_task):
    spark.conf.set(ARROW_BATCH_BYTES_KEY, "64m")
    id_and_size_col = dense.map_rows(
        lambda batch: np.c_[batch[:, 0], [len(batch)] * len(batch)], "values"
    )
    ids, batch_sizes = np.array(
        [row[0] for row in tall_task.select(id_and_size_col).collect()]
    ).T
    assert ids.tolist() == list(range(5000))
    assert batch_sizes.max() < 2000
    sums = dense.sum_batches(
        tall_task, lambda batch: (batch.sum(), len(batch) >= 2000), (), ()
    )
    assert sums == [400 * ids.sum(), 0]
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "64m"


def test_profiles_are_centred_in_small_batches_in_second_session(second_session):
    logs_df = second_session.range(0, 5000, 1, 1).selectExpr(
        "array_repeat(double(id), 400) AS logs"
    )
    centred_col = LogProfiles.measure(logs_df, 400).centred()
    batch_size_udf = F.arrow_udf(
        lambda batch: pa.repeat(len(batch), len(batch)), "bigint"
    )
    assert (
        logs_df.select(batch_size_udf(centred_col).alias("n"))
        .agg(F.max("n"))
        .first()[0]
        < 2000
    )


@pytest.mark.parametrize(
    "job", [*JOBS, corrections.median_polish, scores.rank_based_cluster_scores]
)
def test_job_sets_arrow_batch_limit_only_on_its_own_session(
    spark, second_session, awkward_dir, job
):
    job(second_session, awkward_dir)
    assert second_session.conf.get(ARROW_BATCH_BYTES_KEY, None) == "4m"
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None


def measure_peak_memory_mb(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_factor_model_prediction_has_bounded_peak_memory():
    rng = np.random.default_rng(0)
    loadings = rng.normal(size=(100, 60))
    log_values = rng.normal(8, 1, (1000, 100))
    log_values[:, :5] = np.nan
    model = FactorModel(ColumnScale(np.full(100, 8.0), np.ones(100)), loadings, 0.5)
    predicted, peak_mb = measure_peak_memory_mb(lambda: model.predict(log_values))
    observed_loadings = loadings[5:]
    factors = np.linalg.solve(
        observed_loadings.T @ observed_loadings + 0.5 * np.eye(60),
        observed_loadings.T @ (log_values[:, 5:] - 8).T,
    )
    np.testing.assert_allclose(predicted, np.maximum(8 + (loadings @ factors).T, 0))
    assert peak_mb < 10


def test_correlation_peak_memory_stays_below_batch_size():
    log_values = np.random.default_rng(0).normal(size=(100_000, 50))
    tile_offsets = np.zeros(len(log_values), np.int32)
    arrow_values = dense.to_arrow(log_values)
    batch = pa.record_batch(
        {
            "label": [""] * len(log_values),
            "top": tile_offsets,
            "left": tile_offsets,
            "a": arrow_values,
        }
    )
    moments, peak_mb = measure_peak_memory_mb(
        lambda: correlation._reduce_moment_batches(
            correlation._compute_partial_moments([batch])
        )
    )
    np.testing.assert_allclose(
        moments[5] / moments[0], np.cov(log_values.T, bias=True).ravel()
    )
    assert peak_mb < log_values.nbytes / 1e6
