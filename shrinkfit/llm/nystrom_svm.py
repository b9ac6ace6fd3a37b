"""String-kernel support vector machine using the Nyström approximation, with features kept on the executors.

The landmarks span the features (Williams and Seeger, "Using the Nyström method to speed up kernel machines", 2001).
Newton's method minimizes the squared hinge loss. In each iteration, every task aggregates its support vectors into a
fixed-size moment matrix. A single task sums those matrices and solves the system, so the driver collects only the step.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shrinkfit.llm.string_kernel import SubsequenceKernel
from shrinkfit.sources.scratch import materialize, scratch_scope

# Fixed intercept: a string with no similarity to any landmark lies on the negative margin, even if many positives do too.
BIAS = -1.0

# L2 regularization strength. A string that resembles no other needs this many votes to reach a margin of 0.
_PENALTY = 3.0
_MAX_STEPS = 30
# Newton's method stops once the predicted decrease is less than this fraction of the loss.
_TOLERANCE = 0.01
_EXAMPLES_PER_TASK = 8192
_EXAMPLES_PER_BLOCK = 256
_STEP_SCHEMA = "loss double, step array<double>, promised double"


class SvmModel(NamedTuple):
    """A fitted SVM. A string's margin is `BIAS` plus the coefficient-weighted sum of its kernels with the landmarks."""

    kernel: SubsequenceKernel
    landmarks: pa.Array
    coefficients: np.ndarray


def fit_svm(
    spark: SparkSession,
    examples: pa.Table,
    kernel: SubsequenceKernel,
    landmarks: pa.Array,
) -> SvmModel:
    """Fit an SVM to the strings in `window`. The sign of `votes` is the class label and its magnitude is the weight."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    n_tasks = len(examples) // _EXAMPLES_PER_TASK + 1
    examples_df = spark.createDataFrame(examples).repartition(n_tasks)
    embed = partial(
        _build_feature_blocks, kernel=kernel, landmarks=landmarks, whitening=whitening
    )
    with scratch_scope(spark):
        blocks = materialize(examples_df.mapInArrow(embed, "block binary"))
        solution = _minimize_loss(blocks.coalesce(n_tasks), whitening.shape[1])
    return SvmModel(kernel, landmarks, whitening @ solution)


def _build_feature_blocks(
    batches: Iterator[pa.RecordBatch],
    kernel: SubsequenceKernel,
    landmarks: pa.Array,
    whitening: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield serialized matrices with one row per example, holding its features followed by its votes."""
    for batch in batches:
        features = kernel.matrix(batch["window"], landmarks) @ whitening
        rows = np.column_stack((features, batch["votes"])).astype(np.float32)
        blocks = np.split(
            rows, range(_EXAMPLES_PER_BLOCK, len(rows), _EXAMPLES_PER_BLOCK)
        )
        yield pa.record_batch({"block": [block.tobytes() for block in blocks]})


def _minimize_loss(blocks: DataFrame, n_features: int) -> np.ndarray:
    best_solution = np.zeros(n_features)
    best_loss = np.inf
    step = np.zeros(n_features)
    for _ in range(_MAX_STEPS):
        solution = best_solution + step
        moments = blocks.mapInArrow(
            partial(_support_vector_moments, solution=solution), "moments binary"
        ).repartition(1)
        (result,) = moments.mapInArrow(
            partial(_newton_step, solution=solution), _STEP_SCHEMA
        ).collect()
        if result.loss > best_loss:
            step /= 2
            continue
        best_solution = solution
        best_loss = result.loss
        step = np.array(result.step)
        if result.promised < _TOLERANCE * result.loss:
            break
    return best_solution


def _newton_step(
    batches: Iterator[pa.RecordBatch], solution: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sum all tasks' moments and yield the loss, the Newton step and the predicted decrease in loss (`promised`)."""
    matrices = (
        np.frombuffer(serialized.as_buffer())
        for batch in batches
        for serialized in batch["moments"]
    )
    moments = sum(matrices).reshape(len(solution) + 1, -1)
    residual = np.append(solution, -1)
    hessian = moments[:-1, :-1] + _PENALTY * np.eye(len(solution))
    step = np.linalg.solve(hessian, moments[:-1, -1]) - solution
    loss = residual @ moments @ residual + _PENALTY * solution @ solution
    yield pa.record_batch(
        {"loss": [loss], "step": [step], "promised": [step @ hessian @ step]}
    )


def _support_vector_moments(
    batches: Iterator[pa.RecordBatch], solution: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Compute the weighted second moments of features and target over the examples on or violating the margin."""
    moments = np.zeros((len(solution) + 1,) * 2)
    for block in (block for batch in batches for block in batch["block"]):
        rows = (
            np.frombuffer(block.as_buffer(), np.float32)
            .reshape(-1, len(moments))
            .astype(np.float64)
        )
        weights = np.abs(rows[:, -1])
        labels = np.sign(rows[:, -1])
        is_support, rows[:, -1] = (
            labels * (rows[:, :-1] @ solution + BIAS) <= 1,
            labels - BIAS,
        )
        weighted_rows = rows[is_support] * np.sqrt(weights[is_support, None])
        moments += weighted_rows.T @ weighted_rows
    yield pa.record_batch({"moments": [moments.tobytes()]})
