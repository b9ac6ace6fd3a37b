import numpy as np
import pytest

from shrinkfit.operators import tuning
from shrinkfit.operators.tuning import ErrorCurve, find_best_index, build_penalty_grid
from shrinkfit.plans.penalties import GreedyTuning, tune_coarse_to_fine, tune_cyclically
from shrinkfit.queries import inputs, penalties
from shrinkfit.queries.shared_sql import DEFAULT_PENALTIES
from shrinkfit.settings import NARROW_GRIDS
from tests.brute_force import FACTOR_NAMES, Ratings
from tests.comparison import assert_same_rows

SHORT_GRIDS = {name: [1.0, 20.0] for name in FACTOR_NAMES}


def test_grids_contain_exact_decimal_values_and_both_endpoints():
    assert build_penalty_grid(3.4, 3.6, 0.05) == [3.4, 3.45, 3.5, 3.55, 3.6]
    assert [len(grid) for grid in NARROW_GRIDS.values()] == [17, 11, 31, 21, 31]
    assert all(DEFAULT_PENALTIES[name] in grid for name, grid in NARROW_GRIDS.items())


@pytest.mark.parametrize("bounds", [(0, 1, 0), (0, 1, -1), (2, 1, 1)])
def test_invalid_grid_raises_value_error(bounds):
    with pytest.raises(ValueError, match="a grid needs"):
        build_penalty_grid(*bounds)


@pytest.mark.parametrize(
    ("errors", "winner"),
    [
        ([None, 0.5, 0.5], 1),
        ([0.5 + 5e-13, 0.5], 0),
        ([0.5 + 5e-12, 0.5], 1),
        ([None], None),
        ([], None),
    ],
)
def test_find_best_index_returns_first_candidate_on_tie(errors, winner):
    assert find_best_index(errors) == winner


def test_minimum_at_grid_edge_is_flagged():
    curves = [
        ErrorCurve((1, 2, 3), errors) for errors in [(1, 2, 3), (2, 1, 3), (3, 2, 1)]
    ]
    assert [curve.at_grid_edge for curve in curves] == [True, False, True]


def test_coarse_to_fine_tuning_matches_brute_force(spark, tables):
    ratings = Ratings(tables)
    best_penalties = {}
    expected = []
    for stage, (name, high) in enumerate(
        zip(FACTOR_NAMES, [10, 10, 50, 1_000_000, 100]), start=1
    ):
        low = 0
        for round_no in (1, 2, 3):
            grid = np.linspace(low, high, 11)
            best_idx, rmse = ratings.best(
                best_penalties, name, grid, full_residual=stage < 5
            )
            expected.append(
                pytest.approx(
                    (stage, round_no, name, low, high, grid[best_idx], rmse), abs=1e-9
                )
            )
            best_penalties[name], low, high = (
                grid[best_idx],
                grid[max(best_idx - 1, 0)],
                grid[min(best_idx + 1, 10)],
            )
    assert (
        sorted(map(tuple, penalties.coarse_to_fine_tuning(spark, tables).collect()))
        == expected
    )


def test_cyclic_tuning_matches_brute_force(spark, tables):
    ratings = Ratings(tables)
    current = dict(DEFAULT_PENALTIES)
    expected = {}
    for pass_no in range(1, 11):
        previous = dict(current)
        for name in FACTOR_NAMES:
            best_idx, rmse = ratings.best(current, name, NARROW_GRIDS[name])
            current[name] = NARROW_GRIDS[name][best_idx]
            expected[pass_no, name] = (
                current[name],
                pytest.approx(rmse, abs=1e-9),
                current[name] != previous[name],
            )
        if current == previous:
            break
    assert {
        row[:2]: row[2:]
        for row in penalties.cyclic_penalty_tuning(spark, tables).collect()
    } == expected


def greedy(spark, folder, output):
    return GreedyTuning.resume(
        inputs.load_probe_split(spark, folder), output, SHORT_GRIDS
    ).publish_curves()


def coarse_to_fine(spark, folder, output):
    return tune_coarse_to_fine(
        inputs.build_probe_scorer(spark, folder), output, rounds=1, points=2
    )


def cyclic(spark, folder, output):
    return tune_cyclically(
        inputs.build_probe_scorer(spark, folder), output, SHORT_GRIDS, max_passes=1
    )


@pytest.mark.parametrize("search", [greedy, coarse_to_fine, cyclic])
def test_interrupted_search_resumes_from_first_incomplete_sweep(
    spark, tables, tmp_path, monkeypatch, search
):
    expected = search(spark, tables, str(tmp_path / "undisturbed"))
    original_sweep, swept_positions = tuning.sweep, []

    def interrupt_third_sweep(scorer, factors, position, grid):
        swept_positions.append(position)
        if swept_positions == [0, 1, 2]:
            raise InterruptedError
        return original_sweep(scorer, factors, position, grid)

    monkeypatch.setattr(tuning, "sweep", interrupt_third_sweep)
    with pytest.raises(InterruptedError):
        search(spark, tables, str(tmp_path / "stopped"))
    assert_same_rows(search(spark, tables, str(tmp_path / "stopped")), expected)
    assert swept_positions == [0, 1, 2, 2, 3, 4]
