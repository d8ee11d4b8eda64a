import math

import numpy as np
import pytest

from sparkstudy.functions import special


def test_t_pvalue_known_answers():
    assert special.t_pvalue(1.0, 1.0) == pytest.approx(0.5, abs=1e-12)
    assert special.t_pvalue(1.0, 2.0) == pytest.approx(1 - 1 / math.sqrt(3), abs=1e-12)
    assert special.t_pvalue(1.0, 1.0, "greater") == pytest.approx(0.25, abs=1e-12)
    assert special.t_pvalue(-1.0, 1.0, "less") == pytest.approx(0.25, abs=1e-12)


def test_f_tail_matches_t_squared():
    # F(1, d) is t^2 with d degrees of freedom.
    for t, d in [(1.3, 5.0), (2.5, 40.0), (0.2, 3.0)]:
        assert special.f_sf(t * t, 1.0, d) == pytest.approx(special.t_pvalue(t, d), rel=1e-10)


def test_inverse_normal_round_trip():
    p = np.array([1e-12, 1e-5, 0.01, 0.2, 0.5, 0.7, 0.975, 1 - 1e-9])
    back = special.norm_cdf_vec(special.ndtri(p))
    assert np.allclose(back, p, rtol=1e-9, atol=1e-15)
    assert special.ndtri(0.975) == pytest.approx(1.959963984540054, abs=1e-12)


def test_studentized_range_critical_values():
    # Published 5% points of the studentized range.
    assert special.qtukey(0.95, 3, 10) == pytest.approx(3.877, abs=2e-3)
    assert special.qtukey(0.95, 5, 20) == pytest.approx(4.232, abs=2e-3)
    assert special.qtukey(0.95, 2, 1e9) == pytest.approx(1.959964 * math.sqrt(2), abs=1e-5)


@pytest.mark.parametrize("df", [3.0, 8.0, 60.0, 5000.0])
def test_tukey_with_two_groups_is_the_t_test(df):
    t = 1.7
    assert special.tukey_sf(t * math.sqrt(2), 2, df)[0] == pytest.approx(special.t_pvalue(t, df), rel=1e-7)
