import hashlib
import re
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from shrinkfit.llm import queries
from shrinkfit.llm.__main__ import main
from shrinkfit.sources.outputs import OutputFolder
from shrinkfit.sources.tables import read_table
from tests.comparison import assert_same_rows, run_sql, collect_sorted_tuples
from tests.llm import corpora


def test_substring_dedup_matches_reference_sql(spark, tables):
    assert_same_rows(
        queries.substring_dedup(spark, tables),
        run_sql(tables, queries.SUBSTRING_DEDUP_SQL),
    )


def test_url_filter_matches_reference_sql(spark, larger_tables):
    assert_same_rows(
        queries.url_filter(spark, larger_tables),
        run_sql(larger_tables, queries.URL_FILTER_SQL),
    )


@pytest.mark.parametrize(
    "name", ["spelling_variants", "decontamination", "hard_negatives"]
)
def test_search_queries_match_reference_sql(spark, larger_tables, name):
    expected = run_sql(larger_tables, getattr(queries, f"{name.upper()}_SQL"))
    assert expected.num_rows > 100
    assert_same_rows(getattr(queries, name)(spark, larger_tables), expected)


def test_language_id_is_accurate_on_holdout_set(spark, larger_tables):
    holdout_df = queries.language_id(spark, larger_tables).where("held_out")
    labeled_df = holdout_df.join(
        read_table(spark, larger_tables, "documents"), "doc_id"
    )
    assert labeled_df.agg(F.expr("avg(int(lang_pred = lang))")).first()[0] > 0.98


def test_toxicity_classifier_is_accurate_on_holdout_set(spark, larger_tables):
    holdout_df = queries.toxicity(spark, larger_tables).where("held_out")
    labeled_df = holdout_df.join(read_table(spark, larger_tables, "labels"), "doc_id")
    positive_rates = dict(labeled_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.6


@pytest.mark.parametrize("query", [queries.source_mix, queries.url_filter])
def test_native_query_plans_have_no_python_operators_or_cross_joins(
    spark, tables, query
):
    plan = query(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        "EvalPython|InArrow|InPandas|ExistingRDD|Cartesian|NestedLoop", plan
    )


def test_null_text_is_hashed_as_empty_string(spark, tmp_path):
    corpora.create_documents_df(spark, [(1, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    empty_digest = hashlib.sha256().hexdigest()
    assert collect_sorted_tuples(queries.substring_dedup(spark, str(tmp_path))) == [
        (1, 0, 0, empty_digest)
    ]
    assert collect_sorted_tuples(queries.suffix_dedup(spark, str(tmp_path))) == [
        (1, 0, 0, 0, empty_digest)
    ]
    assert collect_sorted_tuples(queries.bpe_round_trip(spark, str(tmp_path))) == [
        (1, 0, empty_digest, empty_digest)
    ]


def test_cli_writes_query_result(spark, tmp_path):
    corpora.create_documents_df(
        spark, [(1, "a b c"), (2, "A b c"), (3, "d")]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    main(["fingerprints", "--tables", str(tmp_path), "--output", str(tmp_path / "out")])
    output_df = OutputFolder(spark, tmp_path / "out").read("fingerprints")
    assert collect_sorted_tuples(output_df.drop("fingerprint")) == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 0, 3),
    ]
