"""Distribution functions against closed forms, from a few to billions of degrees of freedom."""

import math

import numpy as np
import pytest

from kestrel.functions import clv_models, special


def test_series_that_do_not_settle_are_not_numbers():
    got = special.hyp2f1_series(1.0, 1.0, np.array([2.0, 2.0]), np.array([0.5, 1 - 1e-9]))
    assert got[0] == pytest.approx(2 * math.log(2)) and np.isnan(got[1])


def test_expected_purchases_where_the_formula_has_a_gap():
    at = lambda a: clv_models.bgnbd_expected([4.0, 12.0], [2.0, 0.0], [20.0, 0.0], [30.0, 30.0], 0.3, 5.0, a, 2.5)
    assert np.allclose(at(1.0), (at(0.999) + at(1.001)) / 2, rtol=1e-5) and (at(1.0) > 0).all()
