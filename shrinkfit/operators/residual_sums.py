"""Per-level counts and residual sums, the sufficient statistics for every one-pass model.

    effect[level] = sum over the level's n rows of (outcome - mean - earlier effects) / (n + penalty)

Four optimizations make fitting many models nearly as cheap as fitting one:

* Only the count and the sum are materialized. They don't depend on the factor's own penalty, so they are reused by
  every candidate penalty and by every later model with the same leading factors.
* Sums requested together become extra columns of the same aggregation. A hundred candidates or ten folds need the
  same number of passes and shuffles as one model, and rows are never replicated per model.
* Coarse factors are rolled up from cells (combinations of their levels) instead of raw rows. When many models are
  fitted to bucketed rows, only the cell counts and the margins (sums by each coarse factor alone) are materialized.
* The rows are shuffled at most once. Later passes shuffle only aggregates.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shrinkfit.functions.sql_text import double, quoted
from shrinkfit.functions.statistics import is_finite
from shrinkfit.operators.buckets import (
    BUCKET,
    Lookup,
    IterativeJoinInput,
    bucketed_joins,
)
from shrinkfit.operators.effects import (
    Factor,
    validate_factors,
    high_cardinality_columns,
)
from shrinkfit.operators.joins import fits_broadcast, lookup_all, left_join_attributes
from shrinkfit.sources.scratch import materialize

ALL_ROWS = "true"

# Grouping ID in a margins table: the index of the cell key a row is grouped by, or -1 for per-cell count rows.
_MARGIN = "_margin"
_WHOLE_CELL = -1


@dataclass(frozen=True)
class ResidualSpec:
    """The outcome minus its mean and the given effects, all fitted on the training rows matching a SQL predicate."""

    subset: str
    effects: tuple[EffectSpec, ...] = ()


@dataclass(frozen=True)
class EffectSpec:
    """The inputs that fully determine a factor's fitted effects. Equal specs are computed only once."""

    column: str
    penalty: float
    fitted_to: ResidualSpec


def build_residual_spec(
    factors: Sequence[Factor], subset: str = ALL_ROWS
) -> ResidualSpec:
    """Build the residual spec of a model whose factors are fitted in the given order on `subset`."""
    validate_factors(factors)
    effects: dict[str, EffectSpec] = {}
    for factor in factors:
        preceding_effects = tuple(
            effect for name, effect in effects.items() if name not in factor.ignores
        )
        effects[factor.name] = EffectSpec(
            factor.column, factor.penalty, ResidualSpec(subset, preceding_effects)
        )
    return ResidualSpec(subset, tuple(effects.values()))


def collect_effect_specs(residuals: Iterable[ResidualSpec]) -> list[EffectSpec]:
    return [effect for residual in residuals for effect in residual.effects]


@dataclass(frozen=True)
class SumsTable:
    """A materialized aggregate table with one row per key, and the names of its non-key columns."""

    table: DataFrame
    keys: tuple[str, ...]
    counts: dict[str, str]
    """Maps each subset to its row count column. The count and sums are null for a key with no rows in the subset."""
    totals: dict[ResidualSpec, str]
    attributes: tuple[str, ...]

    def columns(self, residual: ResidualSpec) -> tuple[str, str]:
        return self.counts[residual.subset], self.totals[residual]

    def effect_sql(self, effect: EffectSpec) -> str:
        count, total = self.columns(effect.fitted_to)
        return f"{total} / ({count} + {double(effect.penalty)})"

    def lookup(self, columns: Iterable[str], existing_columns: Iterable[str]) -> Lookup:
        """Build a lookup on a single-key table, selecting `columns` (SQL expressions) and any missing attributes."""
        missing_attributes = sorted(set(self.attributes).difference(existing_columns))
        # A first factor's sums don't depend on any penalty, so every later pass joins the same values.
        is_invariant = not any(residual.effects for residual in self.totals)
        return Lookup(
            self.table,
            self.keys[0],
            [*columns, *map(quoted, missing_attributes)],
            is_invariant,
        )


class _Summands(NamedTuple):
    """Source rows or cells, with SQL for their contribution to each subset's count and each residual's sum."""

    source: DataFrame
    counts: dict[str, str]
    totals: dict[ResidualSpec, str]

    def aggregates(
        self, serial: int
    ) -> tuple[dict[str, str], dict[ResidualSpec, str], list[Column]]:
        """Return the count column names, the sum column names, and the aggregate expressions that compute them."""
        # The serial number avoids column name collisions when several tables are joined to the same rows.
        counts = {subset: f"_n{serial}_{i}" for i, subset in enumerate(self.counts)}
        totals = {residual: f"_s{serial}_{i}" for i, residual in enumerate(self.totals)}
        aggregates = [
            *[
                F.expr(f"sum({self.counts[subset]}) AS {name}")
                for subset, name in counts.items()
            ],
            *[
                F.expr(f"sum({self.totals[residual]}) AS {name}")
                for residual, name in totals.items()
            ],
        ]
        return counts, totals, aggregates


class ResidualSums:
    """Lazily computes and caches residual sums over one table of training rows."""

    def __init__(
        self,
        rows: DataFrame,
        outcome: str,
        factors: Sequence[Factor],
        attributes: DataFrame | None = None,
    ):
        """`attributes` is a dimension table with at most one row per level of the first factor.

        It supplies columns missing from `rows`, and is joined to them together with that factor's sums, which saves a
        full shuffle of the rows.
        """
        self.cell_keys = tuple(factor.column for factor in factors if factor.coarse)
        self._outcome = quoted(outcome)
        self._first_column = factors[0].column
        self._attributes = attributes
        self._unjoined_rows = rows
        self.rows = IterativeJoinInput(rows, high_cardinality_columns(factors, rows))
        self._sizes: dict[str, int] = {}
        self._means: dict[str, float | None] = {}
        self._stored: list[SumsTable] = []

    def size(self, subset: str = ALL_ROWS) -> int:
        self._measure([subset])
        return self._sizes[subset]

    def mean(self, subset: str = ALL_ROWS) -> float | None:
        self._measure([subset])
        return self._means[subset]

    def centred_sql(self, subset: str = ALL_ROWS) -> str:
        """Return SQL for a row's outcome minus the training mean."""
        return f"double({self._outcome}) - {double(self.mean(subset))}"

    def within_cells(self, residual: ResidualSpec) -> ResidualSpec:
        """Return the residual spec with only the effects that vary within a cell."""
        return ResidualSpec(
            residual.subset,
            tuple(e for e in residual.effects if e.column not in self.cell_keys),
        )

    def between_cells(self, residual: ResidualSpec) -> ResidualSpec:
        """Return the residual spec with only the effects that are constant within a cell."""
        return ResidualSpec(
            residual.subset,
            tuple(e for e in residual.effects if e.column in self.cell_keys),
        )

    def outgrow_cells(self, residuals: Sequence[ResidualSpec]) -> bool:
        """Return whether residuals differ within cells on bucketed rows, so each bucket would shuffle wide cell sums."""
        within_specs = dict.fromkeys(map(self.within_cells, residuals))
        return (
            len(within_specs) > 1
            and BUCKET
            in self.attach_to_training_rows(collect_effect_specs(within_specs), ())[
                0
            ].columns
        )

    def tables_for(self, effects: Iterable[EffectSpec]) -> dict[str, SumsTable]:
        """Map each factor column to one table holding the sums for all of its given effects."""
        residuals_by_column: dict[str, list[ResidualSpec]] = {}
        for effect in effects:
            residuals_by_column.setdefault(effect.column, []).append(effect.fitted_to)
        return {
            column: self._table((column,), residuals)
            for column, residuals in residuals_by_column.items()
        }

    def attach(
        self, rows: DataFrame, effects: Sequence[EffectSpec]
    ) -> tuple[DataFrame, dict[EffectSpec, str]]:
        """Join the sums for the given effects to any DataFrame, with one join per factor.

        Returns the joined rows and a SQL expression for each effect, which is null for levels unseen in training.
        """
        lookups, effect_sql = self._lookups(effects, rows.columns)
        tables = [
            (lookup.table.selectExpr(quoted(lookup.key), *lookup.columns), [lookup.key])
            for lookup in lookups
        ]
        return lookup_all(rows, tables), effect_sql

    def attach_in_place(
        self, rows: IterativeJoinInput, effects: Sequence[EffectSpec]
    ) -> tuple[DataFrame, dict[EffectSpec, str]]:
        """Like `attach`, for rows scanned in many passes. The result is best evaluated under `bucketed_joins`."""
        lookups, effect_sql = self._lookups(effects, rows.columns)
        return rows.joined(lookups), effect_sql

    def attach_to_training_rows(
        self, effects: Sequence[EffectSpec], columns: Iterable[str], reuse: bool = False
    ) -> tuple[DataFrame, dict[EffectSpec, str]]:
        """Like `attach_in_place`, for the training rows. Also joins the attributes if a required column is missing."""
        join_keys = {effect.column for effect in effects}
        if self._first_column not in join_keys and join_keys.union(columns).difference(
            self.rows.columns
        ):
            effects = [
                EffectSpec(self._first_column, 0.0, ResidualSpec(ALL_ROWS)),
                *effects,
            ]
        rows, effect_sql = self.attach_in_place(self.rows, effects)
        if reuse and BUCKET in rows.columns:
            with bucketed_joins(rows.sparkSession):
                rows = materialize(rows.drop(BUCKET))
        return rows, effect_sql

    def _lookups(
        self, effects: Sequence[EffectSpec], existing_columns: Sequence[str]
    ) -> tuple[list[Lookup], dict[EffectSpec, str]]:
        tables, lookups = self.tables_for(effects), []
        # Join the attributes first, since they supply the join keys for other tables.
        for column, sums in sorted(
            tables.items(), key=lambda entry: not entry[1].attributes
        ):
            required_columns = {
                name
                for e in effects
                if e.column == column
                for name in sums.columns(e.fitted_to)
            }
            lookups.append(sums.lookup(sorted(required_columns), existing_columns))
        return lookups, {
            effect: tables[effect.column].effect_sql(effect) for effect in effects
        }

    def _table(
        self, keys: tuple[str, ...], residuals: Iterable[ResidualSpec]
    ) -> SumsTable:
        residuals = list(dict.fromkeys(residuals))
        if cached := self._find(keys, residuals):
            return cached
        self._measure(residual.subset for residual in residuals)
        if not set(keys) < set(self.cell_keys):
            summands = self._row_summands(keys, residuals)
        elif margins := self._margins(
            list(dict.fromkeys(map(self.within_cells, residuals)))
        ):
            summands = self._margin_summands(keys[0], residuals, margins)
        else:
            summands = self._cell_summands(residuals)
        self._stored.append(self._add_up(summands, keys, serial=len(self._stored)))
        return self._stored[-1]

    def _find(
        self, keys: tuple[str, ...], residuals: Sequence[ResidualSpec]
    ) -> SumsTable | None:
        return next(
            (
                sums
                for sums in self._stored
                if sums.keys == keys and sums.totals.keys() >= set(residuals)
            ),
            None,
        )

    def _cell_counts(self, residuals: Sequence[ResidualSpec]) -> SumsTable | None:
        """Find a cached table of per-cell row counts for the residuals' subsets. Counts don't depend on any penalty."""
        subsets = {residual.subset for residual in residuals}
        return next(
            (
                sums
                for sums in self._stored
                if sums.keys == self.cell_keys and sums.counts.keys() >= subsets
            ),
            None,
        )

    def _margins(self, within_specs: Sequence[ResidualSpec]) -> SumsTable | None:
        """Return the marginal residual sums for each cell key, or None if the per-cell sums are cached or cheap."""
        keys = (_MARGIN, *self.cell_keys)
        if cached := self._find(keys, within_specs):
            return cached
        if self._find(self.cell_keys, within_specs) or not self.outgrow_cells(
            within_specs
        ):
            return None
        summands = self._row_summands(self.cell_keys, within_specs)
        counts, totals, aggregates = summands.aggregates(serial=len(self._stored))
        key_columns = list(map(quoted, self.cell_keys))
        grouping_ids = list(
            range(
                0 if self._cell_counts(within_specs) else _WHOLE_CELL, len(key_columns)
            )
        )
        cells_df = summands.source.groupBy(BUCKET, *key_columns).agg(*aggregates)
        exploded_df = cells_df.withColumn(
            _MARGIN, F.explode(F.lit(grouping_ids))
        ).selectExpr(
            _MARGIN,
            *[
                f"if({_MARGIN} IN ({_WHOLE_CELL}, {i}), {name}, NULL) AS {name}"
                for i, name in enumerate(key_columns)
            ],
            *counts.values(),
            *[
                f"if({_MARGIN} = {_WHOLE_CELL}, NULL, {name}) AS {name}"
                for name in totals.values()
            ],
        )
        sums = [
            F.sum(name).alias(name) for name in (*counts.values(), *totals.values())
        ]
        with bucketed_joins(exploded_df.sparkSession):
            table = materialize(exploded_df.groupBy(_MARGIN, *key_columns).agg(*sums))
        if _WHOLE_CELL in grouping_ids:
            cell_counts_df = table.filter(F.col(_MARGIN) == _WHOLE_CELL).select(
                *key_columns, *counts.values()
            )
            self._stored.append(
                SumsTable(cell_counts_df, self.cell_keys, counts, {}, ())
            )
        self._stored.append(SumsTable(table, keys, counts, totals, ()))
        return self._stored[-1]

    def _margin_summands(
        self, key: str, residuals: Sequence[ResidualSpec], margins: SumsTable
    ) -> _Summands:
        """Build summands from the key's marginal sums, minus each cell's count times its preceding coarse effects."""
        rows = margins.table.filter(F.col(_MARGIN) == self.cell_keys.index(key))
        counts = {
            residual.subset: margins.counts[residual.subset] for residual in residuals
        }
        totals = {residual: f"_total{i}" for i, residual in enumerate(residuals)}
        margin_exprs = [
            f"{margins.totals[self.within_cells(residual)]} AS {name}"
            for residual, name in totals.items()
        ]
        rows = rows.selectExpr(quoted(key), *counts.values(), *margin_exprs)
        if coarse_effects := collect_effect_specs(map(self.between_cells, residuals)):
            cell_counts = self._cell_counts(residuals)
            cells_df, effect_sql = self.attach(cell_counts.table, coarse_effects)
            adjustment_exprs = []
            for residual, name in totals.items():
                cell_effect_sql = " + ".join(
                    ["0D", *map(effect_sql.get, self.between_cells(residual).effects)]
                )
                adjustment_exprs.append(
                    f"-{cell_counts.counts[residual.subset]} * ({cell_effect_sql}) AS {name}"
                )
            rows = rows.unionByName(
                cells_df.selectExpr(quoted(key), *adjustment_exprs),
                allowMissingColumns=True,
            )
        return _Summands(rows, counts, totals)

    def _row_summands(
        self, keys: Sequence[str], residuals: Sequence[ResidualSpec]
    ) -> _Summands:
        rows, effect_sql = self.attach_to_training_rows(
            collect_effect_specs(residuals), keys
        )
        counts, totals = {}, {}
        for residual in residuals:
            residual_sql = " - ".join(
                [
                    self.centred_sql(residual.subset),
                    *map(effect_sql.get, residual.effects),
                ]
            )
            counts[residual.subset] = f"if({residual.subset}, 1L, NULL)"
            totals[residual] = f"if({residual.subset}, {residual_sql}, NULL)"
        return _Summands(rows, counts, totals)

    def _cell_summands(self, residuals: Sequence[ResidualSpec]) -> _Summands:
        cell_sums = self._table(self.cell_keys, map(self.within_cells, residuals))
        # Coalesce a broadcast-sized cell table to one partition so that aggregating it needs no shuffle.
        source_df = (
            cell_sums.table.coalesce(1)
            if fits_broadcast(cell_sums.table)
            else cell_sums.table
        )
        rows, effect_sql = self.attach(
            source_df, collect_effect_specs(map(self.between_cells, residuals))
        )
        counts, totals = {}, {}
        for residual in residuals:
            count, total = cell_sums.columns(self.within_cells(residual))
            cell_effect_sql = " + ".join(
                map(effect_sql.get, self.between_cells(residual).effects)
            )
            counts[residual.subset] = count
            totals[residual] = (
                f"{total} - {count} * ({cell_effect_sql})" if cell_effect_sql else total
            )
        return _Summands(rows, counts, totals)

    def _add_up(
        self, summands: _Summands, keys: tuple[str, ...], serial: int
    ) -> SumsTable:
        counts, totals, aggregates = summands.aggregates(serial)
        if self._attributes is None or keys != (self._first_column,):
            return SumsTable(
                self.rows.summarize(summands.source, keys, *aggregates),
                keys,
                counts,
                totals,
                (),
            )
        table = summands.source.groupBy(*map(quoted, keys)).agg(*aggregates)
        attributes = tuple(
            column
            for column in self._attributes.columns
            if column != self._first_column
        )
        with bucketed_joins(table.sparkSession):
            table = materialize(
                left_join_attributes(table, self._attributes, self._first_column)
            )
        return SumsTable(table, keys, counts, totals, attributes)

    def _measure(self, subsets: Iterable[str]) -> None:
        uncached_subsets = [
            subset for subset in dict.fromkeys(subsets) if subset not in self._sizes
        ]
        if not uncached_subsets:
            return
        outcome = self._outcome
        n_invalid, *subset_stats = self._unjoined_rows.agg(
            F.count_if(~is_finite(F.col(outcome))),
            *[
                F.expr(
                    f"struct(count_if({subset}), avg(if({subset}, double({outcome}), NULL)))"
                )
                for subset in uncached_subsets
            ],
        ).first()
        if n_invalid:
            raise ValueError(
                f"the outcome {outcome} is null, NaN or infinite in {n_invalid} training rows"
            )
        for subset, (size, mean) in zip(uncached_subsets, subset_stats):
            self._sizes[subset], self._means[subset] = size, mean
