"""Grid search for shrinkage penalties. All candidates in a grid are scored in the same passes over the data."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from shrinkfit.operators.effects import Factor
from shrinkfit.operators.scoring import HoldoutScorer
from shrinkfit.sources.outputs import OutputFolder
from shrinkfit.sources.tables import create_small_df

# Errors within this tolerance are tied, so that floating-point summation order never decides the best penalty.
TIE_TOLERANCE = 1e-12

CURVE_SCHEMA = "grid_idx int, penalty double, rmse double, chosen boolean"


def build_penalty_grid(start: float, stop: float, step: float) -> list[float]:
    """Return evenly spaced penalties from start to stop inclusive, without accumulating rounding error."""
    if step <= 0 or stop < start:
        raise ValueError(
            f"a grid needs start <= stop and a positive step, got {start}, {stop}, {step}"
        )
    exact_start, exact_stop, exact_step = (
        Fraction(str(value)) for value in (start, stop, step)
    )
    return [
        float(exact_start + index * exact_step)
        for index in range((exact_stop - exact_start) // exact_step + 1)
    ]


def find_best_index(errors: Sequence[float | None]) -> int | None:
    """Return the index of the first error within `TIE_TOLERANCE` of the minimum, ignoring None values."""
    min_error = min((error for error in errors if error is not None), default=None)
    return next(
        (
            i
            for i, error in enumerate(errors)
            if error is not None and error <= min_error + TIE_TOLERANCE
        ),
        None,
    )


@dataclass(frozen=True)
class ErrorCurve:
    """The test error for each of a factor's candidate penalties, in ascending penalty order. Empty without test rows."""

    penalties: tuple[float, ...]
    errors: tuple[float, ...]

    def __bool__(self) -> bool:
        return bool(self.penalties)

    @property
    def winner(self) -> int:
        return find_best_index(self.errors)

    @property
    def penalty(self) -> float:
        return self.penalties[self.winner]

    @property
    def rmse(self) -> float:
        return self.errors[self.winner]

    @property
    def at_grid_edge(self) -> bool:
        """Whether the best penalty is at either end of the grid, so the optimum may lie outside it."""
        return self.winner in (0, len(self.penalties) - 1)

    def rows(self) -> list[tuple[int, float, float, bool]]:
        best_idx = self.winner
        return [
            (i, penalty, error, i == best_idx)
            for i, (penalty, error) in enumerate(zip(self.penalties, self.errors))
        ]


def sweep(
    scorer: HoldoutScorer,
    factors: Sequence[Factor],
    position: int,
    grid: Sequence[float],
) -> ErrorCurve:
    """Evaluate each penalty for the factor at `position`, refitting all later factors for every candidate."""
    if not grid:
        raise ValueError(f"the grid of factor {factors[position].name!r} is empty")
    penalties = tuple(sorted(map(float, grid)))
    before = factors[:position]
    tuned_factor = factors[position]
    after = factors[position + 1 :]
    errors = scorer.rmse(
        [[*before, tuned_factor.with_penalty(penalty), *after] for penalty in penalties]
    )
    return (
        ErrorCurve((), ())
        if errors[0] is None
        else ErrorCurve(penalties, tuple(errors))
    )


def reset_penalties_after(factors: Sequence[Factor], position: int) -> list[Factor]:
    """Return the model for a greedy sweep, in which the factors after `position` are unregularized means."""
    return [
        *factors[: position + 1],
        *(factor.unshrunk() for factor in factors[position + 1 :]),
    ]


@dataclass(frozen=True)
class SearchStep:
    """The result of one sweep, including the model updated with the best penalty."""

    position: int
    round_no: int
    curve: ErrorCurve
    changed: bool
    factors: tuple[Factor, ...]

    @property
    def stage(self) -> int:
        return self.position + 1

    @property
    def factor(self) -> Factor:
        return self.factors[self.position]


class PenaltySearch:
    """Penalty searches that checkpoint each sweep's curve and, if interrupted, resume at the first missing one.

    A search returns no steps if no test rows are covered.
    """

    def __init__(self, scorer: HoldoutScorer, output: OutputFolder):
        self._scorer = scorer
        self._output = output

    def greedy(
        self, factors: Sequence[Factor], grids: Mapping[str, Sequence[float]]
    ) -> list[SearchStep]:
        """Tune each factor's penalty in turn, with earlier penalties fixed and later factors unregularized."""
        return list(self._forward(factors, 1, lambda name, _: grids[name]))

    def coarse_to_fine(
        self,
        factors: Sequence[Factor],
        ranges: Mapping[str, tuple[float, float]],
        rounds: int,
        points: int,
    ) -> list[SearchStep]:
        """Like `greedy`, but each round narrows a factor's range to the grid points on either side of the best penalty."""

        def refine_grid(name: str, previous_curve: ErrorCurve | None) -> list[float]:
            bounds = (
                previous_curve.penalties[
                    max(previous_curve.winner - 1, 0) : previous_curve.winner + 2
                ]
                if previous_curve
                else ranges[name]
            )
            low = Fraction(str(bounds[0]))
            high = Fraction(str(bounds[-1]))
            return [
                float(low + (high - low) * Fraction(index, points - 1))
                for index in range(points)
            ]

        return list(self._forward(factors, rounds, refine_grid))

    def cyclic(
        self,
        factors: Sequence[Factor],
        grids: Mapping[str, Sequence[float]],
        max_passes: int,
    ) -> list[SearchStep]:
        """Run coordinate descent: retune each penalty with the others fixed, until a full pass changes none."""
        steps: list[SearchStep] = []
        for pass_no in range(1, max_passes + 1):
            for position in range(len(factors)):
                step = self._step(
                    factors, factors, position, pass_no, grids[factors[position].name]
                )
                if step is None:
                    return steps
                steps.append(step)
                factors = step.factors
            if not any(step.changed for step in steps[-len(factors) :]):
                break
        return steps

    def _forward(
        self,
        factors: Sequence[Factor],
        rounds: int,
        next_grid: Callable[[str, ErrorCurve | None], Sequence[float]],
    ) -> Iterator[SearchStep]:
        for position in range(len(factors)):
            curve = None
            for round_no in range(1, rounds + 1):
                grid = next_grid(factors[position].name, curve)
                step = self._step(
                    factors,
                    reset_penalties_after(factors, position),
                    position,
                    round_no,
                    grid,
                )
                if step is None:
                    return
                yield step
                factors, curve = step.factors, step.curve

    def _step(
        self,
        factors: Sequence[Factor],
        sweep_factors: Sequence[Factor],
        position: int,
        round_no: int,
        grid: Sequence[float],
    ) -> SearchStep | None:
        factor = factors[position]
        table_name = f"curves/{position + 1}-{factor.name}-{round_no}"
        if self._output.is_finished(table_name):
            points = sorted(self._output.read(table_name).collect())
            curve = ErrorCurve(
                tuple(point.penalty for point in points),
                tuple(point.rmse for point in points),
            )
        else:
            curve = sweep(self._scorer, sweep_factors, position, grid)
            self._output.publish(
                table_name,
                create_small_df(self._output.spark, curve.rows(), CURVE_SCHEMA),
            )
        if not curve:
            return None
        updated_factors = (
            *factors[:position],
            factor.with_penalty(curve.penalty),
            *factors[position + 1 :],
        )
        return SearchStep(
            position, round_no, curve, curve.penalty != factor.penalty, updated_factors
        )
