from shrinkfit.cli import available_queries, main
from shrinkfit.plans.training import load_model
from shrinkfit.queries.models import PREDICT_RATINGS_SQL
from shrinkfit.session import RECOMMENDED_SETTINGS, build_session
from shrinkfit.sources.outputs import OutputFolder
from tests.comparison import assert_same_rows, run_sql


def test_list_describes_every_query_on_one_line(capsys):
    main(["list"])
    listed_queries = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.endswith(".")
    ]
    assert listed_queries == list(available_queries())


def test_train_then_predict(spark, tables, tmp_path):
    model_path = str(tmp_path / "model")
    predictions_path = str(tmp_path / "predictions")
    main(["train", "--tables", tables, "--output", model_path])
    main(
        [
            "predict",
            "--tables",
            tables,
            "--model",
            model_path,
            "--output",
            predictions_path,
        ]
    )
    assert_same_rows(
        OutputFolder(spark, predictions_path).read("predictions"),
        run_sql(tables, PREDICT_RATINGS_SQL),
    )

    main(
        [
            "train",
            "--tables",
            tables,
            "--output",
            model_path,
            "--penalties",
            "1",
            "2",
            "3",
            "4",
            "5",
        ]
    )
    assert [factor.penalty for factor in load_model(spark, model_path).factors] == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_query_prints_and_writes_result(spark, tables, tmp_path, capsys):
    main(["query", "audit_ratings", "--tables", tables, "--output", str(tmp_path)])
    assert "repeated_row" in capsys.readouterr().out
    assert OutputFolder(spark, tmp_path).read("audit_ratings").count() == 8


def test_existing_config_overrides_recommended_settings(spark):
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    assert spark.conf.get(config_key) == RECOMMENDED_SETTINGS[config_key]
    spark.conf.set(config_key, "5m")
    try:
        assert build_session().conf.get(config_key) == "5m"
    finally:
        spark.conf.set(config_key, RECOMMENDED_SETTINGS[config_key])
