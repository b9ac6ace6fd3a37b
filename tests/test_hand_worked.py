"""Test reports on tables small enough to compute the expected results by hand."""

import math

import pytest

from shrinkfit.queries import exploration, splits
from tests import awkward_data
from tests.comparison import collect_sorted_tuples

SAME_METADATA_MOVIES = [(movie_id, "Film (2000)", "Drama") for movie_id in range(1, 5)]

# The global mean is 3. Movie 1 averages one star above it and movie 2 one below; no other factor has an effect.
TWO_BY_TWO_RATINGS = [(1, 1, 5.0, 0), (1, 2, 1.0, 0), (2, 1, 3.0, 0), (2, 2, 3.0, 0)]
TWO_BY_TWO_PROBES = [(1, 1, 1, 4.0, 0), (2, 2, 2, 3.0, 0), (3, 9, 1, 1.0, 0)]
SHRINKAGE_FACTOR = 2 / (2 + 3.85)

DUPLICATE_RATINGS = [(1, 1, 4.0, 0)] * 20


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, ratings, probes=(), movies=SAME_METADATA_MOVIES):
        tables = {
            "ratings": awkward_data.table(awkward_data.RATING_FIELDS, ratings),
            "probe_ratings": awkward_data.table(
                {"probe_id": "int64", **awkward_data.RATING_FIELDS}, probes
            ),
            "movies": awkward_data.table(awkward_data.MOVIE_FIELDS, movies),
        }
        return [
            pytest.approx(row)
            for row in collect_sorted_tuples(
                query(spark, awkward_data.write(tmp_path, tables))
            )
        ]

    return run_query


def test_variance_by_factor(run):
    # For movies, both sums of squares are 4, so within-group variance is 4 / 2 and between-group is (4 - 2) / (4 - 2).
    assert run(exploration.variance_by_factor, TWO_BY_TWO_RATINGS) == [
        ("genres", 1, 0, None),
        ("movie", 2, 0.5, 2),
        ("user", 2, 0, None),
        ("weekday", 1, 0, None),
        ("year", 1, 0, None),
    ]


def test_audit_ratings(run):
    ratings = [(1, 1, 4.0, 5)] * 3 + [
        (1, 1, 4.0, None),
        (2, 1, None, 5),
        (2, 9, 99.0, 5),
        (3, 9, math.nan, 5),
    ]
    assert run(exploration.audit_ratings, ratings) == [
        ("null_rating", 1),
        ("null_time", 1),
        ("off_scale_rating", 2),
        ("repeated_row", 2),
        ("rerated_pair", 1),
        ("rows", 7),
        ("unlisted_movie", 2),
        ("unrated_movie", 3),
    ]


def test_audit_release_years(run):
    movies = [(1, "Ulba 3092", None), (2, "Regular (1999)", None), (3, None, None)]
    ratings = [*TWO_BY_TWO_RATINGS, (3, 1, 99.0, 0)]
    expected = [(1, "Ulba 3092", 309, 2), (3, None, None, 0)]
    assert run(exploration.audit_release_years, ratings, movies=movies) == expected


def test_audit_splits(run):
    split_sizes = {
        "inner_test": 9,
        "inner_train": 9,
        "outer_train": 18,
        "validation": 2,
    }
    assert run(splits.audit_splits, DUPLICATE_RATINGS) == [
        (name, n, 1, 1, 4, n) for name, n in split_sizes.items()
    ]
