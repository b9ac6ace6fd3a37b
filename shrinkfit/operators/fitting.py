"""Fit additive models in one forward pass, where each factor is fitted to the residuals of the preceding factors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shrinkfit.functions.sql_text import double, quoted
from shrinkfit.operators.buckets import BUCKET
from shrinkfit.operators.effects import EffectsModel, Factor, validate_factors
from shrinkfit.operators.residual_sums import (
    ALL_ROWS,
    EffectSpec,
    ResidualSpec,
    ResidualSums,
    collect_effect_specs,
    build_residual_spec,
)


class Trainer:
    """Fits multiple models over the given factor columns of one table, caching the aggregates they share."""

    def __init__(
        self,
        rows: DataFrame,
        outcome: str,
        factors: Sequence[Factor],
        keep: Sequence[str] = (),
        attributes: DataFrame | None = None,
    ):
        """`rows` is scanned several times, so it should be materialized or cheap to recompute.

        `keep` lists extra columns to retain for training subset predicates or for `fitted_rows`. `attributes` is a
        dimension table with at most one row per level of the first factor. It supplies factor columns not in `rows`.
        """
        validate_factors(factors)
        self.spark = rows.sparkSession
        self.outcome = outcome
        self.columns = (*(factor.column for factor in factors), outcome)
        self._kept = list(dict.fromkeys([*self.columns, *keep]))
        rows = rows.selectExpr(
            *(quoted(column) for column in rows.columns if column in self._kept)
        )
        self.inputs = [rows] if attributes is None else [rows, attributes]
        if missing := set(self._kept).difference(
            *(table.columns for table in self.inputs)
        ):
            raise ValueError(
                f"the training rows lack the factor or outcome columns {sorted(missing)}"
            )
        self.sums = ResidualSums(rows, outcome, factors, attributes)

    def fit(self, factors: Sequence[Factor]) -> EffectsModel:
        """Fit one model on all training rows."""
        effects = build_residual_spec(factors).effects
        sums_by_column = self.sums.tables_for(effects)
        effect_tables = {}
        for factor, effect in zip(factors, effects):
            sums = sums_by_column[factor.column]
            effect_tables[factor.name] = sums.table.selectExpr(
                quoted(factor.column),
                f"{sums.counts[ALL_ROWS]} AS n",
                f"{sums.effect_sql(effect)} AS effect",
            )
        return EffectsModel(
            tuple(factors), self.sums.mean(), self.sums.size(), effect_tables
        )

    def predict(
        self, rows: DataFrame, models: Mapping[str, Sequence[Factor]]
    ) -> DataFrame:
        """Add a prediction column named after each model, and each level's training row count as `n_<factor>`."""
        residuals = {
            name: build_residual_spec(factors) for name, factors in models.items()
        }
        effects = collect_effect_specs(residuals.values())
        joined_df, effect_sql = self.sums.attach(rows, effects)
        exprs = {
            name: self._prediction_sql(residual, effect_sql)
            for name, residual in residuals.items()
        }
        exprs |= self._counts_sql(
            [factor for factors in models.values() for factor in factors],
            effects,
            ALL_ROWS,
        )
        return _select_with_expressions(joined_df, rows.columns, exprs)

    def fitted_rows(self, factors: Sequence[Factor], reuse: bool = False) -> DataFrame:
        """Return the training rows with the model's `b_<factor>`, `n_<factor>`, `pred` and `residual` columns."""
        effects = build_residual_spec(factors).effects
        joined_df, effect_sql = self.sums.attach_to_training_rows(
            effects, self._kept, reuse
        )
        return _select_with_expressions(
            joined_df, self._kept, self._fit_sql(factors, ALL_ROWS, effect_sql)
        )

    def residuals(self, factors: Sequence[Factor], keys: Sequence[str]) -> DataFrame:
        """Return each training row's `keys`, bucket (if any) and `residual`. Best evaluated under `bucketed_joins`."""
        joined_df, effect_sql = self.sums.attach_to_training_rows(
            build_residual_spec(factors).effects, keys
        )
        columns = [*keys, BUCKET] if BUCKET in joined_df.columns else keys
        return _select_with_expressions(
            joined_df,
            columns,
            {"residual": self._fit_sql(factors, ALL_ROWS, effect_sql)["residual"]},
        )

    def out_of_fold_rows(
        self, factors: Sequence[Factor], fold_sql: str, n_folds: int
    ) -> DataFrame:
        """Like `fitted_rows`, but score each row with a model fitted on the other folds, to avoid target leakage.

        `fold_sql` is a SQL expression for the 0-based fold index. Results are null for a level found in no other fold.
        """
        subsets = [f"({fold_sql}) != {fold}" for fold in range(n_folds)]
        effects = collect_effect_specs(
            build_residual_spec(factors, subset) for subset in subsets
        )
        joined_df, effect_sql = self.sums.attach_to_training_rows(effects, self._kept)
        fits = [self._fit_sql(factors, subset, effect_sql) for subset in subsets]
        cases = {
            name: " ".join(
                f"WHEN {fold} THEN {fit[name]}" for fold, fit in enumerate(fits)
            )
            for name in fits[0]
        }
        return _select_with_expressions(
            joined_df,
            self._kept,
            {name: f"CASE {fold_sql} {whens} END" for name, whens in cases.items()},
        )

    def _fit_sql(
        self,
        factors: Sequence[Factor],
        subset: str,
        effect_sql: Mapping[EffectSpec, str],
    ) -> dict[str, str]:
        residual = build_residual_spec(factors, subset)
        prediction = self._prediction_sql(residual, effect_sql)
        exprs = {
            factor.effect_column: effect_sql[effect]
            for factor, effect in zip(factors, residual.effects)
        }
        exprs |= self._counts_sql(factors, list(effect_sql), subset)
        return exprs | {
            "pred": prediction,
            "residual": f"{quoted(self.outcome)} - ({prediction})",
        }

    def _prediction_sql(
        self, residual: ResidualSpec, effect_sql: Mapping[EffectSpec, str]
    ) -> str:
        return " + ".join(
            [
                double(self.sums.mean(residual.subset)),
                *map(effect_sql.get, residual.effects),
            ]
        )

    def _counts_sql(
        self,
        factors: Sequence[Factor],
        joined_effects: Sequence[EffectSpec],
        subset: str,
    ) -> dict[str, str]:
        sums_by_column = self.sums.tables_for(joined_effects)
        return {
            factor.count_column: sums_by_column[factor.column].counts[subset]
            for factor in factors
        }


def fit_effects(
    rows: DataFrame, outcome: str, factors: Sequence[Factor]
) -> EffectsModel:
    """Fit one model. Factor order matters, since each is fitted once to the residuals of the preceding factors."""
    return Trainer(rows, outcome, factors).fit(factors)


def _select_with_expressions(
    rows: DataFrame, columns: Sequence[str], exprs: Mapping[str, str]
) -> DataFrame:
    return rows.selectExpr(
        *map(quoted, columns),
        *(f"{sql} AS {quoted(name)}" for name, sql in exprs.items()),
    )
