"""Ordinary least squares regression per group.

Spark aggregates each group into its Gram matrix (sums of products) in one pass. The resulting
normal equations are small and are solved in exact rational arithmetic, so singular systems are
detected without a tolerance and the result does not depend on row order.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, pandas_udf

_FIT_SCHEMA = "intercept double, weights array<double>, rms_error double"


def fit_linear(
    df: DataFrame, group_col: str, features: Sequence[str], target: str
) -> DataFrame:
    """Regress `target` on `features` (all 32-bit integers) for each group, skipping rows with nulls.

    Returns `group_col`, `training_rows`, `intercept`, `weights` (in the order of `features`) and
    `rms_error`. The last three are null when the solution is not unique.
    """
    terms = [lit(1), *map(col, features), col(target)]

    def sum_products(row: int, column: int) -> Column:
        i, j = sorted((row, column))
        return F.sum((terms[i].cast("bigint") * terms[j]).cast("decimal(28,0)"))

    indices = range(len(terms))
    gram_matrix = array(
        *(array(*(sum_products(row, column) for column in indices)) for row in indices)
    )
    training_df = df.dropna(subset=[group_col, *features, target])
    aggregated = training_df.groupBy(group_col).agg(
        count("*").alias("training_rows"), gram_matrix.alias("sums")
    )
    return aggregated.withColumn("fit", _make_solver()("sums")).select(
        group_col, "training_rows", "fit.*"
    )


def predict_linear(features: Sequence[str]) -> Column:
    """Return the predicted value for rows that have been joined to the result of `fit_linear`."""
    return sum(
        (col("weights")[i] * col(name) for i, name in enumerate(features)),
        col("intercept"),
    )


def _make_solver():
    # Nested functions are pickled by value, so executors do not need this package installed.
    def solve(gram_matrix) -> tuple:
        """Solve by Gauss-Jordan elimination, which leaves the residual sum of squares in the last cell."""
        matrix = [[Fraction(cell) for cell in row] for row in gram_matrix]
        row_count = matrix[0][0]
        for i in range(len(matrix) - 1):
            # A Gram matrix is positive semidefinite, so a zero pivot means there is no unique solution.
            if matrix[i][i] == 0:
                return None, None, None
            pivot_row = [cell / matrix[i][i] for cell in matrix[i]]
            matrix = [
                [cell - row[i] * pivot_cell for cell, pivot_cell in zip(row, pivot_row)]
                for row in matrix
            ]
            matrix[i] = pivot_row
        intercept, *weights, squared_error = (row[-1] for row in matrix)
        return (
            float(intercept),
            [float(weight) for weight in weights],
            math.sqrt(squared_error / row_count),
        )

    @pandas_udf(_FIT_SCHEMA)
    def solve_normal_equations(gram_matrices: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(solve, gram_matrices), columns=["intercept", "weights", "rms_error"]
        )

    return solve_normal_equations
