"""Spark ML Estimator and Model wrappers for the additive effects model."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from shrinkfit.operators.effects import EffectsModel, Factor
from shrinkfit.operators.fitting import fit_effects
from shrinkfit.sources.outputs import OutputFolder


class _EffectsParams(
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    penalties = Param(
        Params._dummy(),
        "penalties",
        "one shrinkage penalty per input column",
        TypeConverters.toListFloat,
    )
    unseenAsZero = Param(
        Params._dummy(),
        "unseenAsZero",
        "whether an unseen level counts as 0 or gives null",
        TypeConverters.toBoolean,
    )

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(penalties=[], unseenAsZero=False)
        self._set(**params)


class AdditiveEffects(_EffectsParams, Estimator):
    """Fits one effect per level of each column in `inputCols`, in order. Applies no shrinkage without `penalties`."""

    def _fit(self, dataset: DataFrame) -> AdditiveEffectsModel:
        columns = self.getInputCols()
        penalties = self.getOrDefault(self.penalties) or [0.0] * len(columns)
        if len(penalties) != len(columns):
            raise ValueError(
                f"{len(columns)} input columns need as many penalties, got {len(penalties)}"
            )
        factors = [
            Factor(column, column, penalty)
            for column, penalty in zip(columns, penalties)
        ]
        return self._copyValues(
            AdditiveEffectsModel(fit_effects(dataset, self.getLabelCol(), factors))
        )


class AdditiveEffectsModel(_EffectsParams, Model):
    def __init__(self, effects: EffectsModel | None = None):
        super().__init__()
        self.effects = effects

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.effects.predict(
            dataset, self.getPredictionCol(), self.getOrDefault(self.unseenAsZero)
        )

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.effects.save(OutputFolder(self.sparkSession, path))


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> AdditiveEffectsModel:
        model = super().load(path)
        model.effects = EffectsModel.load(OutputFolder(self.sparkSession, path))
        return model
