"""Brute-force, single-machine reference implementations of the jobs that can't be expressed in SQL."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from shrinkfit.queries import shared_sql as sql
from tests.comparison import run_sql

FACTOR_NAMES = list(sql.COLUMNS)


class Ratings:
    """Training rows and scorable test rows from a table folder, with each factor's levels integer-encoded."""

    def __init__(self, folder: str):
        level_columns = ", ".join(
            f'{column}::VARCHAR AS "{name}"' for name, column in sql.COLUMNS.items()
        )
        fitted_sql = sql.with_fitted_effects(sql.TRAINING_AND_PROBES)
        query = f"SELECT rating, is_train, probe_id, pred, {level_columns} FROM {fitted_sql} WHERE pred IS NOT NULL"
        self.rows = run_sql(folder, query).to_pandas()
        self.train = self.rows.is_train.to_numpy()
        self.codes = {
            name: pd.factorize(self.rows[name], use_na_sentinel=False)[0]
            for name in FACTOR_NAMES
        }
        self.centred = (
            self.rows.rating - self.rows.rating[self.train].mean()
        ).to_numpy()

    @property
    def test_rows(self) -> pd.DataFrame:
        return (
            self.rows[~self.train].astype({"probe_id": "int64"}).set_index("probe_id")
        )

    def effect(self, factor: str, residuals: np.ndarray, penalty: float) -> np.ndarray:
        """Return, for each row, the regularized mean of the training residuals for its factor level."""
        codes = self.codes[factor]
        return (
            np.bincount(codes, residuals * self.train)
            / (np.bincount(codes, self.train) + penalty)
        )[codes]

    def one_pass(
        self, penalties: Mapping[str, float], full_residual: bool = False
    ) -> dict[str, np.ndarray]:
        effects: dict[str, np.ndarray] = {}
        for factor in FACTOR_NAMES:
            skipped_factor = (
                "weekday" if factor == "genres" and not full_residual else None
            )
            previous_effects = sum(
                effect for other, effect in effects.items() if other != skipped_factor
            )
            effects[factor] = self.effect(
                factor, self.centred - previous_effects, penalties.get(factor, 0)
            )
        return effects

    def rmse(self, effects: Mapping[str, np.ndarray], train: bool = False) -> float:
        return root_mean_square(
            (self.centred - sum(effects.values()))[self.train == train]
        )

    def best(
        self,
        penalties: Mapping[str, float],
        factor: str,
        grid: Sequence[float],
        full_residual: bool = False,
    ) -> tuple[int, float]:
        """Return the index and test RMSE of the best penalty in the grid, refitting the model for each candidate."""
        errors = np.array(
            [
                self.rmse(self.one_pass({**penalties, factor: penalty}, full_residual))
                for penalty in grid
            ]
        )
        best_index = int(np.argmax(errors <= errors.min() + 1e-12))
        return best_index, errors[best_index]


def root_mean_square(values) -> float:
    return float(np.sqrt(np.mean(np.square(values))))


def compute_component_sizes(
    edges: Sequence[tuple[int, int]],
) -> list[tuple[int, int, int, int]]:
    """Return each connected component's minimum user ID and its user, movie and edge counts, using union-find."""
    parent: dict = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for user, movie in edges:
        parent[find_root(("user", user))] = find_root(("movie", movie))
    edges_by_root: dict = {}
    for edge in edges:
        edges_by_root.setdefault(find_root(("user", edge[0])), []).append(edge)
    endpoints = [zip(*component_edges) for component_edges in edges_by_root.values()]
    return sorted(
        (min(users), len(set(users)), len(set(movies)), len(users))
        for users, movies in endpoints
    )


def read_archive_lines(zip_bytes: bytes | None) -> list[tuple[str, int, str]] | None:
    """Return (member name, line number, text) for each ratings or movies line, or None if the archive is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes or b""))
        members = {
            name: archive.read(name)
            for name in archive.namelist()
            if re.search(r"(^|/)(ratings|movies)\.dat$", name)
        }
    except zipfile.BadZipFile:
        return None
    return [
        (name, line_number, line.decode("utf-8", "replace"))
        for name, data in members.items()
        for line_number, line in enumerate(data.splitlines(), start=1)
    ]
