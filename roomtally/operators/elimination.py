"""Solve a sparse, diagonally dominant linear system within a single task.

Low-degree unknowns are eliminated first, which removes chains and cycles of any length in linear
time. The remaining core is well connected. It is solved as a dense matrix if it is small, and
otherwise with GMRES, which converges quickly on well-connected systems.
"""

import heapq

import numpy as np
import pandas as pd

# Eliminate an unknown only if doing so writes at most this many terms.
_MAX_FILL_IN = 64

# A dense matrix of this many unknowns takes 32 MB.
_MAX_DENSE = 2000

_GMRES_RESTART = 60

Equations = list[dict[int, float]]


def solve_system(terms: pd.DataFrame) -> pd.DataFrame:
    """Return the ``solution`` for each ``unknown`` of one system. See ``solve`` for the schema."""
    unknowns = pd.Index(sorted(set(terms["unknown"])))
    rows = unknowns.get_indexer(terms["unknown"])
    columns = unknowns.get_indexer(terms["other"])
    constants = np.stack(terms["constants"])
    values = np.zeros((len(unknowns), constants.shape[1]))
    np.add.at(values, rows, constants)
    equations: Equations = [{} for _ in unknowns]
    for row, column, coefficient in zip(
        rows.tolist(), columns.tolist(), terms["coefficient"]
    ):
        equations[row][column] = equations[row].get(column, 0.0) + coefficient

    eliminated = _eliminate(equations, values)
    core = np.setdiff1d(np.arange(len(unknowns)), eliminated)
    if len(core):
        values[core] = _solve_core(equations, values, core)
    for unknown in reversed(eliminated):
        diagonal = equations[unknown].pop(unknown)
        off_diagonal_sum = sum(
            factor * values[other] for other, factor in equations[unknown].items()
        )
        values[unknown] = (values[unknown] - off_diagonal_sum) / diagonal
    return pd.DataFrame(
        {"system": terms["system"][0], "unknown": unknowns, "solution": [*values]}
    )


def _eliminate(equations: Equations, rhs: np.ndarray) -> list[int]:
    """Eliminate low-fill-in unknowns in place, lowest cost first, and return the pivot order."""
    rows_by_column: list[set[int]] = [set() for _ in equations]
    for row, equation in enumerate(equations):
        for column in equation.keys() - {row}:
            rows_by_column[column].add(row)

    def estimate_fill_in(unknown: int) -> int:
        return len(rows_by_column[unknown]) * (len(equations[unknown]) - 1)

    queue = sorted(
        (estimate_fill_in(unknown), unknown) for unknown in range(len(equations))
    )
    pivot_order = {}
    while queue and queue[0][0] <= _MAX_FILL_IN:
        cost, pivot = heapq.heappop(queue)
        if pivot in pivot_order or cost != estimate_fill_in(pivot):
            continue
        pivot_order[pivot], pivot_row = None, equations[pivot]
        other_columns = pivot_row.keys() - {pivot}
        for target_row in rows_by_column[pivot]:
            factor = equations[target_row].pop(pivot) / pivot_row[pivot]
            rhs[target_row] -= factor * rhs[pivot]
            for other in other_columns:
                equations[target_row][other] = (
                    equations[target_row].get(other, 0.0) - factor * pivot_row[other]
                )
        for other in other_columns:
            rows_by_column[other] |= rows_by_column[pivot] - {other}
            rows_by_column[other].remove(pivot)
        for neighbour in other_columns | rows_by_column[pivot]:
            heapq.heappush(queue, (estimate_fill_in(neighbour), neighbour))
    return list(pivot_order)


def _solve_core(equations: Equations, rhs: np.ndarray, core: np.ndarray) -> np.ndarray:
    entries = [(row, *term) for row in core for term in equations[row].items()]
    rows, columns, coefficients = map(np.array, zip(*entries))
    rows, columns = np.searchsorted(core, rows), np.searchsorted(core, columns)
    if len(core) <= _MAX_DENSE:
        matrix = np.zeros((len(core), len(core)))
        matrix[rows, columns] = coefficients
        return np.linalg.solve(matrix, rhs[core])
    # Symmetric diagonal scaling keeps the symmetric part positive definite, so restarts converge.
    scales = coefficients[rows == columns] ** -0.5
    scaled = coefficients * scales[rows] * scales[columns]
    solutions = [
        _gmres(rows, columns, scaled, b * scales) * scales for b in rhs[core].T
    ]
    return np.transpose(solutions)


def _gmres(
    rows: np.ndarray, columns: np.ndarray, entries: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Run restarted GMRES until rounding errors stop the residual from decreasing."""

    def matvec(vector: np.ndarray) -> np.ndarray:
        return np.bincount(rows, entries * vector[columns], len(rhs))

    solution = np.zeros_like(rhs)
    residual = rhs
    previous_norm = np.inf
    while 0 < (residual_norm := np.linalg.norm(residual)) < previous_norm:
        basis = np.zeros((_GMRES_RESTART + 1, len(rhs)))
        hessenberg = np.zeros((_GMRES_RESTART + 1, _GMRES_RESTART))
        basis[0] = residual / residual_norm
        for step in range(_GMRES_RESTART):
            krylov_vector = matvec(basis[step])
            # Run Gram-Schmidt twice to keep the basis orthogonal in floating point.
            for _ in range(2):
                projections = basis[: step + 1] @ krylov_vector
                hessenberg[: step + 1, step] += projections
                krylov_vector -= projections @ basis[: step + 1]
            hessenberg[step + 1, step] = np.linalg.norm(krylov_vector)
            if hessenberg[step + 1, step] < 1e-13:
                break
            basis[step + 1] = krylov_vector / hessenberg[step + 1, step]
        solution += (
            np.linalg.lstsq(hessenberg, residual_norm * np.eye(_GMRES_RESTART + 1)[0])[
                0
            ]
            @ basis[:-1]
        )
        residual = rhs - matvec(solution)
        previous_norm = residual_norm
    return solution
