"""The additive effects model, which predicts a global mean plus one effect for the row's level of each factor."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shrinkfit.functions.sql_text import double, quoted
from shrinkfit.operators.joins import lookup_all, union_all
from shrinkfit.sources.outputs import OutputFolder
from shrinkfit.sources.tables import create_small_df

MEAN_FACTOR = "mu"
MODEL_TABLE = "model"


@dataclass(frozen=True)
class Factor:
    """A categorical column. Each distinct value, including null, is a level with its own effect."""

    name: str
    column: str
    penalty: float = 0.0
    """A level's effect is the sum of its n residuals divided by n + penalty. Infinity disables the factor."""
    ignores: tuple[str, ...] = ()
    """Names of earlier factors whose effects are not subtracted from the residual that this one is fitted to."""
    coarse: bool = False
    """Low-cardinality hint. Such factors are fitted on pre-aggregated cell totals, with the same result."""

    def __post_init__(self) -> None:
        if not self.penalty >= 0:
            raise ValueError(
                f"the penalty of factor {self.name!r} must be 0 or more, got {self.penalty}"
            )

    @property
    def effect_column(self) -> str:
        return f"b_{self.name}"

    @property
    def count_column(self) -> str:
        return f"n_{self.name}"

    def with_penalty(self, penalty: float) -> Factor:
        return replace(self, penalty=penalty)

    def unshrunk(self) -> Factor:
        """Return an unregularized copy whose effects are the mean residuals after all earlier factors."""
        return replace(self, penalty=0.0, ignores=())


def validate_factors(factors: Sequence[Factor]) -> None:
    """Raise ValueError on an empty list, duplicate names or columns, or `ignores` that aren't earlier factors."""
    names = [factor.name for factor in factors]
    if not names:
        raise ValueError("a model needs at least one factor")
    if len(set(names)) < len(names) or len({factor.column for factor in factors}) < len(
        names
    ):
        raise ValueError(
            f"each factor needs a name and a column of its own, got {names}"
        )
    for position, factor in enumerate(factors):
        if unknown := set(factor.ignores) - set(names[:position]):
            raise ValueError(
                f"factor {factor.name!r} can only ignore earlier factors, not {sorted(unknown)}"
            )


def high_cardinality_columns(factors: Sequence[Factor], df: DataFrame) -> list[str]:
    """Return the factor columns in `df` that are not marked `coarse`, or all of them if every one is."""
    present = [factor for factor in factors if factor.column in df.columns]
    return [factor.column for factor in present if not factor.coarse] or [
        factor.column for factor in present
    ]


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model. Its effect tables stay distributed, since they grow with the data."""

    factors: tuple[Factor, ...]
    mean: float | None
    """The mean training label, or None if there were no training rows."""
    n_rows: int
    tables: Mapping[str, DataFrame]
    """Effect tables by factor name, with one row per training level: the factor's column, `n` and `effect`."""

    def only(self, names: Collection[str]) -> EffectsModel:
        """Return a copy of the model restricted to the named factors."""
        return replace(
            self,
            factors=tuple(factor for factor in self.factors if factor.name in names),
        )

    def attach(
        self, df: DataFrame, counts: bool = False, reuse: bool = False
    ) -> DataFrame:
        """Join each factor's effect as `b_<name>`, and optionally the level's training row count as `n_<name>`.

        Both are null for unseen levels. Set `reuse` if the result will be read more than once.
        """
        lookups = []
        for factor in self.factors:
            columns = [
                quoted(factor.column),
                f"effect AS {quoted(factor.effect_column)}",
            ]
            if counts:
                columns.append(f"n AS {quoted(factor.count_column)}")
            lookups.append(
                (self.tables[factor.name].selectExpr(*columns), [factor.column])
            )
        return lookup_all(df, lookups, reuse=reuse)

    def prediction(self, unseen_as_zero: bool = False) -> Column:
        """Return the mean plus the attached effects, unclipped. Unseen levels give null unless `unseen_as_zero`."""
        effects = [quoted(factor.effect_column) for factor in self.factors]
        if unseen_as_zero:
            effects = [f"coalesce({effect}, 0D)" for effect in effects]
        return F.expr(" + ".join([double(self.mean), *effects]))

    def predict(
        self, df: DataFrame, output_col: str = "pred", unseen_as_zero: bool = False
    ) -> DataFrame:
        """Add a prediction column to `df`, which must contain the factor columns."""
        return self.attach(df).select(
            *map(quoted, df.columns), self.prediction(unseen_as_zero).alias(output_col)
        )

    def describe(self) -> DataFrame:
        """Return the model as a table of `factor`, `level`, `n` and `effect`, with the mean as the factor 'mu'."""
        level_dfs = [
            self.tables[factor.name].select(
                F.lit(factor.name).alias("factor"),
                F.col(quoted(factor.column)).cast("string").alias("level"),
                "n",
                "effect",
            )
            for factor in self.factors
        ]
        mean_rows = [(MEAN_FACTOR, None, self.n_rows, self.mean)] if self.n_rows else []
        schema = "factor string, level string, n bigint, effect double"
        return union_all(
            [create_small_df(level_dfs[0].sparkSession, mean_rows, schema), *level_dfs]
        )

    def save(self, folder: OutputFolder, name: str = MODEL_TABLE) -> EffectsModel:
        """Publish the model as a single new version and return the reloaded copy. Earlier versions stay usable."""
        metadata = {
            "mean": self.mean,
            "n_rows": self.n_rows,
            "factors": [asdict(factor) for factor in self.factors],
        }
        folder.publish_bundle(
            name,
            {factor.name: self.tables[factor.name] for factor in self.factors},
            metadata,
        )
        return EffectsModel.load(folder, name)

    @staticmethod
    def load(folder: OutputFolder, name: str = MODEL_TABLE) -> EffectsModel:
        """Load the current version of a saved model."""
        tables, metadata = folder.read_bundle(name)
        factors = tuple(
            Factor(**{**fields, "ignores": tuple(fields["ignores"])})
            for fields in metadata["factors"]
        )
        return EffectsModel(factors, metadata["mean"], metadata["n_rows"], tables)
