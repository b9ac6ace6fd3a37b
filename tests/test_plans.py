"""Test the physical plans, which determine how jobs scale to data far larger than the test datasets."""

import io
import re
from contextlib import redirect_stdout

import pytest

from shrinkfit.operators.tuning import sweep
from shrinkfit.queries import inputs, models, splits
from shrinkfit.settings import FACTORS
from shrinkfit.sources import scratch
from tests.jobs import counted_jobs


@pytest.fixture
def stored(monkeypatch):
    """Capture the DataFrames written to scratch tables during a test."""
    dfs, original_store = [], scratch._store
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda df, folder: dfs.append(df) or original_store(df, folder),
    )
    return dfs


def explain_plans(dfs):
    with redirect_stdout(io.StringIO()) as buffer:
        for df in dfs:
            df.explain("formatted")
    return buffer.getvalue()


def count_rating_shuffles(dfs):
    return len(re.findall(r"\) Exchange\nInput .*\brating#", explain_plans(dfs)))


@pytest.mark.parametrize(("session", "expected"), [("spark", 0), ("no_broadcast", 2)])
def test_fit_shuffles_ratings_at_most_once_by_movie_and_once_by_user(
    request, tables, stored, session, expected
):
    inputs.fit_default_model(request.getfixturevalue(session), tables)
    assert count_rating_shuffles(stored) == expected
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow|Window", explain_plans(stored)
    )


def test_first_pass_prunes_columns_and_pushes_down_filters(spark, tables, stored):
    inputs.trainer(spark, tables).fit(FACTORS[:1])
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in explain_plans(stored)
    assert (
        "GreaterThanOrEqual(rating,0.5), LessThanOrEqual(rating,5.0)"
        in explain_plans(stored)
    )


def test_sweep_pass_count_is_independent_of_grid_size(spark, tables, stored):
    sweep(inputs.build_probe_scorer(spark, tables), FACTORS, 0, [1])
    num_passes = len(stored)
    sweep(inputs.build_probe_scorer(spark, tables), FACTORS, 0, range(12))
    assert len(stored) == 2 * num_passes


def test_low_cardinality_factor_sweeps_do_not_rescan_ratings(spark, tables, stored):
    scorer = inputs.build_probe_scorer(spark, tables)
    scorer.rmse([FACTORS])
    stored.clear()
    for factor_index in (2, 3, 4):
        sweep(scorer, FACTORS, factor_index, [1, 2])
    assert stored and "rating#" not in explain_plans(stored)


def test_stratified_split_does_not_shuffle_ratings(no_broadcast, tables, stored):
    split_df = splits.stratified_split(no_broadcast, tables)
    ratings, boundary_buckets = stored
    assert count_rating_shuffles([ratings, split_df]) == 0
    # Only buckets that contain a sample cutoff are ranked, and the filter that selects them is pushed down to the scan.
    assert "PushedFilters: [In(_bucket" in explain_plans([boundary_buckets])
    assert boundary_buckets.count() < ratings.count() / 100


@pytest.mark.parametrize(
    ("query", "most"), [(models.final_holdout_rmse, 48), (models.naive_model_rmse, 64)]
)
def test_split_fit_and_score_stay_within_job_limit(spark, tables, query, most):
    with counted_jobs(spark) as jobs:
        query(spark, tables).collect()
    assert 0 < len(jobs) <= most


def test_training_split_is_read_without_join_or_sampling_hash(spark, tables):
    assert not re.search(
        "Join|md5", explain_plans([inputs.load_outer_split(spark, tables).train])
    )
