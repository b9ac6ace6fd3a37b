import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer

from shrinkfit.ml import AdditiveEffects
from tests.comparison import collect_sorted_tuples


def test_estimator_works_in_saved_and_reloaded_pipeline(spark, tmp_path):
    parity_transformer = SQLTransformer(
        statement="SELECT *, id % 2 AS parity FROM __THIS__"
    )
    estimator = AdditiveEffects(
        inputCols=["parity"], labelCol="id", penalties=[2], unseenAsZero=True
    )
    Pipeline(stages=[parity_transformer, estimator]).fit(spark.range(4)).save(
        str(tmp_path / "fitted")
    )

    predictions = PipelineModel.load(str(tmp_path / "fitted")).transform(
        spark.range(-1, 2)
    )

    assert collect_sorted_tuples(predictions) == [
        (-1, -1, 1.5),
        (0, 0, 1.25),
        (1, 1, 1.75),
    ]


def test_fit_requires_one_penalty_per_input_column(spark):
    with pytest.raises(ValueError, match="need as many penalties"):
        AdditiveEffects(inputCols=["id"], labelCol="id", penalties=[1, 2]).fit(
            spark.range(4)
        )
