"""Compute test errors for many models in a single pass over the test set."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shrinkfit.functions.sql_text import double, quoted
from shrinkfit.operators.buckets import IterativeJoinInput, bucketed_joins
from shrinkfit.operators.effects import Factor
from shrinkfit.operators.fitting import Trainer
from shrinkfit.operators.residual_sums import (
    ALL_ROWS,
    EffectSpec,
    ResidualSpec,
    collect_effect_specs,
    build_residual_spec,
)
from shrinkfit.session import run_concurrently, with_setting
from shrinkfit.sources.scratch import materialize


class Trial(NamedTuple):
    """A model and the SQL predicates that select its training and test rows."""

    factors: Sequence[Factor]
    train: str = ALL_ROWS
    test: str = ALL_ROWS


class TrialErrors(NamedTuple):
    n_train: int
    n_test: int
    n_cold: int
    """Number of cold-start test rows, which have a level not seen in the trial's training rows."""
    rmse_covered: float | None
    """RMSE over the test rows, excluding cold-start rows."""
    rmse_all: float | None
    """RMSE over all test rows, using an effect of 0 for unseen levels."""

    @property
    def n_covered(self) -> int:
        return self.n_test - self.n_cold


def run_trials(
    trainer: Trainer, test_data: DataFrame | IterativeJoinInput, trials: Sequence[Trial]
) -> list[TrialErrors]:
    """Fit and evaluate models that differ in their training or test rows, such as cross-validation folds.

    All trials must have the same factors in the same order. Each row is joined once, however many trials test it.
    An existing `IterativeJoinInput`, such as the trainer's own, is not shuffled again.
    """
    if not trials:
        return []
    test_input = (
        test_data
        if isinstance(test_data, IterativeJoinInput)
        else trainer.sums.rows.companion(test_data)
    )
    with bucketed_joins(trainer.spark):
        grouped_errors = _compute_trial_errors(trainer, test_input, trials).groupBy(
            "trial", "is_cold"
        )
        summary_rows = grouped_errors.agg(
            F.count("*"), F.expr("sum(error * error)")
        ).collect()
    totals = {
        (trial_idx, is_cold): (n, sse) for trial_idx, is_cold, n, sse in summary_rows
    }
    results = []
    for trial_idx, trial in enumerate(trials):
        (n_covered, sse_covered), (n_cold, sse_cold) = (
            totals.get((trial_idx, is_cold), (0, 0.0)) for is_cold in (False, True)
        )
        n_train = trainer.sums.size(trial.train)
        n_test = n_covered + n_cold
        rmse_all = (
            _rmse_from_squared_errors(sse_covered + sse_cold, n_test)
            if n_train
            else None
        )
        results.append(
            TrialErrors(
                n_train,
                n_test,
                n_cold,
                _rmse_from_squared_errors(sse_covered, n_covered),
                rmse_all,
            )
        )
    return results


def _compute_trial_errors(
    trainer: Trainer, test_input: IterativeJoinInput, trials: Sequence[Trial]
) -> DataFrame:
    """Return `trial`, `error` and `is_cold` for each row in each trial that tests it.

    Each level's effects for all trials are joined as one array column, which keeps the generated code small.
    """
    lookups, effect_exprs = [], []
    for factor_idx, effect_specs in enumerate(
        zip(
            *(build_residual_spec(t.factors, t.train).effects for t in trials),
            strict=True,
        )
    ):
        [sums] = trainer.sums.tables_for(effect_specs).values()
        array_sql = f"array({', '.join(map(sums.effect_sql, effect_specs))}) AS _effects{factor_idx}"
        # Spark sizes an array as a single element. Keep the sum columns so the table size isn't underestimated.
        lookup = sums.lookup([array_sql, *sums.totals.values()], test_input.columns)
        # Join lookups with attributes first, since the attributes are join keys for other tables.
        lookups.insert(0 if sums.attributes else factor_idx, lookup)
        effect_exprs.append(f"_effects{factor_idx}[_trial]")
    trial_ids_sql = ", ".join(
        f"if({trial.test}, {trial_idx}, NULL)" for trial_idx, trial in enumerate(trials)
    )
    means_sql = ", ".join(double(trainer.sums.mean(trial.train)) for trial in trials)
    error_sql = " - ".join(
        [
            quoted(trainer.outcome),
            f"array({means_sql})[_trial]",
            *(f"coalesce({e}, 0D)" for e in effect_exprs),
        ]
    )
    return (
        test_input.joined(lookups)
        .selectExpr("*", f"stack({len(trials)}, {trial_ids_sql}) AS _trial")
        .filter("_trial IS NOT NULL")
        .selectExpr(
            "_trial AS trial",
            f"{error_sql} AS error",
            f"isnull({' + '.join(effect_exprs)}) AS is_cold",
        )
    )


class HoldoutScorer:
    """Scores candidate models on one test set, using only rows whose levels all appear in the training data.

    The test rows are pre-aggregated to a count, a mean and a sum of squared deviations per cell. Candidates that differ
    only in their coarse factors are then scored from those aggregates, without rescanning the rows. For bucketed
    input, other candidates are scored row by row, since their cell aggregates would be larger than the rows.
    """

    def __init__(self, trainer: Trainer, test: DataFrame):
        self.trainer = trainer
        # Like the training rows, the test rows may lack the columns that the trainer's attributes supply.
        required_cols = {*test.columns, *trainer.sums.rows.columns}
        test = test.select(
            *(quoted(name) for name in trainer.columns if name in required_cols)
        )
        self.inputs = [*trainer.inputs, test]
        self._test = trainer.sums.rows.companion(test)
        self._cells: list[tuple[DataFrame, dict[ResidualSpec, int]]] = []

    def rmse(self, candidates: Sequence[Sequence[Factor]]) -> list[float | None]:
        """Return each candidate's RMSE, or None if no test row is covered. All must have the same factors."""
        sums = self.trainer.sums
        residuals = [build_residual_spec(factors) for factors in candidates]
        within_specs = list(map(sums.within_cells, residuals))
        between_specs = list(map(sums.between_cells, residuals))
        cached = next(
            (entry for entry in self._cells if entry[1].keys() >= set(within_specs)),
            None,
        )
        if cached is None and sums.outgrow_cells(within_specs):
            return self._rmse_by_row(residuals)
        cells_df, slots = cached or self._test_cells(
            within_specs, meanwhile_fit=collect_effect_specs(between_specs)
        )
        cells_df, effect_sql = sums.attach(
            cells_df, collect_effect_specs(between_specs)
        )
        sse_exprs = []
        for slot, between_spec in zip(map(slots.get, within_specs), between_specs):
            mean_error_sql = " - ".join(
                [f"_mean{slot}", *map(effect_sql.get, between_spec.effects)]
            )
            sse_exprs.append(f"_spread{slot} + _n * pow({mean_error_sql}, 2)")
        n_covered_sql = f"sum(if(isnull({sse_exprs[0]}), 0, _n))"
        n, *sse_totals = cells_df.selectExpr(
            n_covered_sql, *(f"sum({expr})" for expr in sse_exprs)
        ).first()
        return [_rmse_from_squared_errors(sse, n) for sse in sse_totals]

    def _rmse_by_row(self, residuals: Sequence[ResidualSpec]) -> list[float | None]:
        sums = self.trainer.sums
        spark = self.trainer.spark
        df, effect_sql = sums.attach_in_place(
            self._test, collect_effect_specs(residuals)
        )
        error_exprs = [
            " - ".join([sums.centred_sql(), *map(effect_sql.get, residual.effects)])
            for residual in residuals
        ]
        df = df.selectExpr(
            *(f"{expr} AS _r{slot}" for slot, expr in enumerate(error_exprs))
        )
        # The JVM won't JIT-compile methods over 8000 bytes, and codegen for all candidates' effects would exceed that.
        with bucketed_joins(spark), with_setting(
            spark, "spark.sql.codegen.hugeMethodLimit", "8000"
        ):
            n, *sse_totals = df.selectExpr(
                "count(_r0)", *(f"sum({name} * {name})" for name in df.columns)
            ).first()
        return [_rmse_from_squared_errors(sse, n) for sse in sse_totals]

    def _test_cells(
        self, residuals: Sequence[ResidualSpec], meanwhile_fit: Sequence[EffectSpec]
    ) -> tuple[DataFrame, dict[ResidualSpec, int]]:
        """Aggregate each cell to a count `_n` and, per residual slot, a `_mean` and sum of squared deviations `_spread`."""
        sums = self.trainer.sums
        slots = {
            residual: slot for slot, residual in enumerate(dict.fromkeys(residuals))
        }
        df, effect_sql = sums.attach_in_place(self._test, collect_effect_specs(slots))

        group_keys = [quoted(key) for key in sums.cell_keys]
        residual_exprs = []
        agg_exprs = ["count(_r0) AS _n"]
        for residual, slot in slots.items():
            residual_exprs.append(
                " - ".join([sums.centred_sql(), *map(effect_sql.get, residual.effects)])
                + f" AS _r{slot}"
            )
            mean_sql = f"sum(_r{slot}) / count(_r0)"
            agg_exprs.append(f"{mean_sql} AS _mean{slot}")
            agg_exprs.append(
                f"sum(_r{slot} * _r{slot}) - sum(_r{slot}) * ({mean_sql}) AS _spread{slot}"
            )
        summary_df = (
            df.selectExpr(*group_keys, *residual_exprs)
            .groupBy(*group_keys)
            .agg(*map(F.expr, agg_exprs))
        )
        spark = self.trainer.spark
        with bucketed_joins(spark):
            cells_df, _ = run_concurrently(
                spark,
                lambda: materialize(summary_df),
                lambda: sums.tables_for(meanwhile_fit),
            )
        self._cells.append((cells_df, slots))
        return cells_df, slots


def _rmse_from_squared_errors(sse: float | None, n: int | None) -> float | None:
    return math.sqrt(max(sse, 0.0) / n) if n else None
