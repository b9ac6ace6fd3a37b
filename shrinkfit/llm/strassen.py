"""Exact integer matrix multiplication using Strassen's algorithm ("Gaussian elimination is not optimal", 1969)."""

from __future__ import annotations

import numpy as np

STRASSEN_CUTOFF = 32


def strassen_product(
    a: np.ndarray, b: np.ndarray, cutoff: int = STRASSEN_CUTOFF
) -> np.ndarray:
    """Multiply two int64 matrices of any compatible shape, recursing on seven half-size products instead of eight.

    Odd dimensions are zero-padded, and the product is computed directly if any dimension is at most `cutoff`.
    Intermediate values may overflow, but only addition, subtraction and multiplication are used, so every result entry
    that fits in 64 bits is exact.
    """
    if min(*a.shape, b.shape[1]) <= max(cutoff, 1):
        return np.einsum("ik,kj->ij", a, b)
    (a11, a12, a21, a22), (b11, b12, b21, b22) = _split_quadrants(a), _split_quadrants(
        b
    )
    m1 = strassen_product(a11 + a22, b11 + b22, cutoff)
    m2 = strassen_product(a21 + a22, b11, cutoff)
    m3 = strassen_product(a11, b12 - b22, cutoff)
    m4 = strassen_product(a22, b21 - b11, cutoff)
    m5 = strassen_product(a11 + a12, b22, cutoff)
    m6 = strassen_product(a21 - a11, b11 + b12, cutoff)
    m7 = strassen_product(a12 - a22, b21 + b22, cutoff)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[
        : len(a), : b.shape[1]
    ]


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    n_rows, n_columns = matrix.shape
    if n_rows % 2 or n_columns % 2:
        matrix = np.pad(matrix, ((0, n_rows % 2), (0, n_columns % 2)))
    mid_row, mid_col = (dim // 2 for dim in matrix.shape)
    return (
        matrix[:mid_row, :mid_col],
        matrix[:mid_row, mid_col:],
        matrix[mid_row:, :mid_col],
        matrix[mid_row:, mid_col:],
    )
