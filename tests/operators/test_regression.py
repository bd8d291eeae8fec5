import numpy as np
import pytest

from tests.support import create_df
from tillworks.operators.regression import fit_linear

SCHEMA = "team string, a int, b int, c int, target int"


def test_fit_matches_numpy_least_squares(spark):
    samples = np.random.default_rng(6).integers(-50, 100, size=(60, 4))
    rows = [("x", *map(int, row)) for row in samples] + [
        ("x", None, 1, 1, 1),
        (None, 1, 1, 1, 1),
    ]

    (fit,) = fit_linear(
        create_df(spark, rows, SCHEMA), "team", ["a", "b", "c"], "target"
    ).collect()

    expected_coefficients, (squared_error,), _, _ = np.linalg.lstsq(
        np.c_[np.ones(60), samples[:, :3]], samples[:, 3]
    )
    assert fit.training_rows == 60
    assert [fit.intercept, *fit.weights] == pytest.approx(expected_coefficients)
    assert fit.rms_error == pytest.approx((squared_error / 60) ** 0.5)


def test_distinguishes_exact_from_near_collinearity(spark):
    collinear_rows = [(n * 10**8, n * 10**8 + 7, 0, n) for n in range(20)]
    rows = [("exact", *row) for row in collinear_rows] + [
        ("near", *row) for row in [*collinear_rows, (0, 8, 0, 5)]
    ]

    fits = {
        fit.team: fit
        for fit in fit_linear(
            create_df(spark, rows, SCHEMA), "team", ["a", "b"], "target"
        ).collect()
    }

    assert fits["exact"][2:] == (None, None, None)
    assert fits["near"].weights == pytest.approx([1e-8 - 5, 5], abs=1e-12)
    assert fits["near"].rms_error == 0
