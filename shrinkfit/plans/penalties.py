"""Tune the five shrinkage penalties. Test rows with a level unseen in training are excluded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shrinkfit.functions.statistics import root_mean_square
from shrinkfit.operators.fitting import Trainer
from shrinkfit.operators.scoring import HoldoutScorer
from shrinkfit.operators.tuning import (
    CURVE_SCHEMA,
    PenaltySearch,
    SearchStep,
    find_best_index,
    sweep,
    reset_penalties_after,
)
from shrinkfit.plans.splits import TrainTestSplit
from shrinkfit.settings import (
    FACTOR_COLUMNS,
    FACTORS,
    NAIVE_FACTORS,
    NARROW_GRIDS,
    OUTCOME,
    WIDE_GRIDS,
)
from shrinkfit.sources.outputs import OutputFolder, open_resumable_folder
from shrinkfit.sources.tables import create_small_df

Grids = Mapping[str, Sequence[float]]


class GreedyTuning:
    """Runs one greedy tuning pass over the five factors and publishes its report tables.

    Each stage's curve is checkpointed to the output folder, so a restart does not recompute completed stages.
    """

    def __init__(
        self,
        split: TrainTestSplit,
        output: OutputFolder,
        grids: Grids = NARROW_GRIDS,
        attributes: DataFrame | None = None,
    ):
        """If given, `attributes` supplies the movie attributes, as in `Trainer`, replacing those columns in `split`."""
        if attributes is not None:
            split = TrainTestSplit(
                *(df.drop(*attributes.drop(FACTORS[0].column).columns) for df in split)
            )
        self._scorer = HoldoutScorer(
            Trainer(split.train, OUTCOME, FACTORS, attributes=attributes), split.test
        )
        self._output = output
        self._grids = grids
        self._steps: list[SearchStep] | None = None

    @staticmethod
    def resume(
        split: TrainTestSplit,
        output: str,
        grids: Grids = NARROW_GRIDS,
        attributes: DataFrame | None = None,
    ) -> GreedyTuning:
        """Start a tuning run in the output folder, or resume an existing run with the same inputs and grids."""
        inputs = split if attributes is None else [*split, attributes]
        return GreedyTuning(
            split,
            open_resumable_folder(output, inputs, ("greedy", FACTORS, grids)),
            grids,
            attributes,
        )

    def steps(self) -> list[SearchStep]:
        if self._steps is None:
            self._steps = PenaltySearch(self._scorer, self._output).greedy(
                FACTORS, self._grids
            )
        return self._steps

    def naive_rmse(self) -> float | None:
        """Return the RMSE without shrinkage. If called before `steps`, it shares its scans with the first stage."""

        def score_baseline() -> DataFrame:
            first_factor, *other_factors = NAIVE_FACTORS
            penalties = [0.0, *self._grids[first_factor.name]]
            rmses = self._scorer.rmse(
                [
                    [first_factor.with_penalty(penalty), *other_factors]
                    for penalty in penalties
                ]
            )
            return create_small_df(self._output.spark, [(rmses[0],)], "rmse double")

        return self._output.stage("naive_error", score_baseline).first().rmse

    def publish_penalties(self) -> DataFrame:
        """Publish the best penalty per stage. A value on the grid boundary suggests that the grid should be shifted."""
        rows = [
            (
                step.stage,
                step.factor.name,
                step.curve.penalty,
                step.curve.rmse,
                step.curve.at_grid_edge,
            )
            for step in self.steps()
        ]
        schema = "stage int, factor string, penalty double, rmse double, at_grid_edge boolean"
        return self._publish("penalties", rows, schema)

    def publish_curves(self) -> DataFrame:
        """Publish the RMSE of every candidate penalty, for plotting tuning curves."""
        rows = [
            (step.stage, grid_idx, step.factor.name, *point)
            for step in self.steps()
            for grid_idx, *point in step.curve.rows()
        ]
        schema = "stage int, grid_idx int, factor string, penalty double, rmse double, chosen boolean"
        return self._publish("tuning_curves", rows, schema)

    def publish_comparison(self) -> DataFrame:
        """Publish the RMSE with zero to five effects regularized, and the percentage gain over the naive model."""
        baseline_rmse = self.naive_rmse()
        rmses = [
            baseline_rmse,
            *([step.curve.rmse for step in self.steps()] or [None] * len(FACTORS)),
        ]
        rows = []
        for stage, rmse in enumerate(rmses):
            method = (
                "Shrunk: " + ", ".join(factor.name for factor in FACTORS[:stage])
                if stage
                else "No shrinkage"
            )
            rows.append(
                (
                    stage,
                    method,
                    rmse,
                    100 * (1 - rmse / baseline_rmse) if baseline_rmse else None,
                )
            )
        return self._publish(
            "model_comparison",
            rows,
            "stage int, method string, rmse double, gain_pct double",
        )

    def _publish(self, table_name: str, rows: list[tuple], schema: str) -> DataFrame:
        return self._output.publish(
            table_name, create_small_df(self._output.spark, rows, schema)
        )


def sweep_penalty(
    scorer: HoldoutScorer, factor: str, grid: Sequence[float] | None = None
) -> DataFrame:
    """Compute one factor's RMSE curve, by default over its wide grid. Earlier factors keep their default penalties."""
    factor_index = list(FACTOR_COLUMNS).index(factor)
    curve = sweep(
        scorer,
        reset_penalties_after(FACTORS, factor_index),
        factor_index,
        grid or WIDE_GRIDS[factor],
    )
    return create_small_df(scorer.trainer.spark, curve.rows(), CURVE_SCHEMA)


def joint_penalty_grid(
    trainer: Trainer, test: DataFrame, penalties: Sequence[int] = range(11)
) -> DataFrame:
    """Compute the RMSE of a model with only movie and user effects for every pair of integer penalties.

    One fit per movie penalty is enough, since a user penalty p only scales the unregularized effect by n / (n + p).
    """
    movie, user, _, weekday, _ = NAIVE_FACTORS
    penalties = sorted(penalties)
    # The weekday effect is not scored here; it only serves to exclude test rows with an unseen weekday.
    models = {"by_weekday": [weekday]}
    for penalty in penalties:
        models[f"movie{penalty}"] = [movie.with_penalty(penalty)]
        models[f"both{penalty}"] = [movie.with_penalty(penalty), user]
    stack_args = ", ".join(
        f"{penalty}, movie{penalty} - {OUTCOME}, both{penalty} - movie{penalty}"
        for penalty in penalties
    )
    rmse_df = (
        trainer.predict(test, models)
        .filter(f"by_weekday + both{penalties[0]} IS NOT NULL")
        .selectExpr(
            "n_user",
            f"stack({len(penalties)}, {stack_args}) AS (movie_penalty, error, effect)",
        )
        .groupBy("movie_penalty")
        .agg(
            *[
                root_mean_square(
                    F.expr(f"error + effect * n_user / (n_user + {penalty})")
                )
                for penalty in penalties
            ]
        )
    )
    grid = [
        (movie_penalty, *point)
        for movie_penalty, *rmses in sorted(rmse_df.collect())
        for point in zip(penalties, rmses)
    ]
    best_index = find_best_index([rmse for _, _, rmse in grid])
    rows = [(*point, index == best_index) for index, point in enumerate(grid)]
    return create_small_df(
        trainer.spark,
        rows,
        "movie_penalty int, user_penalty int, rmse double, chosen boolean",
    )


def tune_coarse_to_fine(
    scorer: HoldoutScorer, output: str, rounds: int = 3, points: int = 11
) -> DataFrame:
    """Narrow each penalty's search range over successive rounds, avoiding the need for hand-picked narrow grids."""
    ranges = {name: (grid[0], grid[-1]) for name, grid in WIDE_GRIDS.items()}
    folder = open_resumable_folder(
        output, scorer.inputs, ("coarse to fine", FACTORS, ranges, rounds, points)
    )
    rows = []
    for step in PenaltySearch(scorer, folder).coarse_to_fine(
        FACTORS, ranges, rounds, points
    ):
        low, *_, high = step.curve.penalties
        rows.append(
            (
                step.stage,
                step.round_no,
                step.factor.name,
                low,
                high,
                step.curve.penalty,
                step.curve.rmse,
            )
        )
    schema = "stage int, round_no int, factor string, range_low double, range_high double, penalty double, rmse double"
    return folder.publish("rounds", create_small_df(folder.spark, rows, schema))


def tune_cyclically(
    scorer: HoldoutScorer,
    output: str,
    grids: Grids = NARROW_GRIDS,
    max_passes: int = 10,
) -> DataFrame:
    """Run coordinate descent from the default penalties until none improves on its grid or `max_passes` is reached."""
    folder = open_resumable_folder(output, scorer.inputs, ("cyclic", FACTORS, grids))
    rows = [
        (
            step.round_no,
            step.factor.name,
            step.curve.penalty,
            step.curve.rmse,
            step.changed,
        )
        for step in PenaltySearch(scorer, folder).cyclic(FACTORS, grids, max_passes)
    ]
    schema = "pass_no int, factor string, penalty double, rmse double, changed boolean"
    return folder.publish("visits", create_small_df(folder.spark, rows, schema))
