"""Distribution functions for p-values, written with ``math`` and ``numpy``.

They are applied per test result row (a few rows per job) inside Arrow-batched
pandas UDFs, see :mod:`sparkstudy.functions.pvalues`. Methods:

* regularized incomplete beta by its continued fraction (modified Lentz),
  for Student's t and Fisher's F;
* the standard normal CDF from ``math.erfc``;
* the inverse normal CDF by Wichura's algorithm AS 241 (PPND16);
* the studentized range distribution by Gauss-Legendre quadrature of its
  defining double integral, and its quantile by bisection.
"""

from __future__ import annotations

import math

import numpy as np

_SQRT2 = math.sqrt(2.0)
_SQRT_PI = math.sqrt(math.pi)

# Beyond this many degrees of freedom Student's t and the studentized range are
# evaluated at their normal limits; the difference is below 1e-7.
LARGE_DF = 1e7


def _betacf(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = 1.0
    d = 1.0 - qab * x / qap
    if abs(d) < tiny:
        d = tiny
    d = 1.0 / d
    h = d
    max_iter = int(200 + 20 * math.sqrt(max(a, b)))
    for m in range(1, max_iter + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function I_x(a, b)."""
    if not (a > 0 and b > 0) or math.isnan(x):
        return math.nan
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _betacf(a, b, x) / a
    return 1.0 - math.exp(log_front) * _betacf(b, a, 1.0 - x) / b


def norm_sf(z: float) -> float:
    """Upper tail of the standard normal distribution."""
    return 0.5 * math.erfc(z / _SQRT2)


def norm_cdf(z: float) -> float:
    return 0.5 * math.erfc(-z / _SQRT2)


def t_sf(t: float, df: float) -> float:
    """P(T > t) for Student's t with ``df`` degrees of freedom (df may be fractional)."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return math.nan
    if math.isinf(t):
        return 0.0 if t > 0 else 1.0
    if df > LARGE_DF:
        return norm_sf(t)
    x = df / (df + t * t)
    tail = 0.5 * betainc(df / 2.0, 0.5, x)
    return tail if t > 0 else 1.0 - tail


def t_pvalue(t: float, df: float, alternative: str = "two-sided") -> float:
    """p-value of a t statistic: 'two-sided', 'less' (lower tail) or 'greater'."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return math.nan
    if alternative == "greater":
        return t_sf(t, df)
    if alternative == "less":
        return t_sf(-t, df)
    if df > LARGE_DF:
        return math.erfc(abs(t) / _SQRT2)
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def f_sf(f: float, df1: float, df2: float) -> float:
    """Upper tail P(F > f) of Fisher's F distribution."""
    if f is None or df1 is None or df2 is None or math.isnan(f) or df1 <= 0 or df2 <= 0:
        return math.nan
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    return betainc(df2 / 2.0, df1 / 2.0, df2 / (df2 + df1 * f))


# --- inverse normal CDF (Wichura 1988, AS 241, PPND16) ----------------------
# Coefficients of the three rational approximations, highest power first.
_PPND16_CENTRAL_NUM = (2509.0809287301226727, 33430.575583588128105, 67265.770927008700853,
                       45921.953931549871457, 13731.693765509461125, 1971.5909503065514427,
                       133.14166789178437745, 3.387132872796366608)
_PPND16_CENTRAL_DEN = (5226.495278852545925, 28729.085735721942674, 39307.89580009271061,
                       21213.794301586595867, 5394.1960214247511077, 687.1870074920579083,
                       42.313330701600911252, 1.0)
_PPND16_NEAR_NUM = (7.7454501427834140764e-4, 0.0227238449892691845833, 0.24178072517745061177,
                    1.27045825245236838258, 3.64784832476320460504, 5.7694972214606914055,
                    4.6303378461565452959, 1.42343711074968357734)
_PPND16_NEAR_DEN = (1.05075007164441684324e-9, 5.475938084995344946e-4, 0.0151986665636164571966,
                    0.14810397642748007459, 0.68976733498510000455, 1.6763848301838038494,
                    2.05319162663775882187, 1.0)
_PPND16_FAR_NUM = (2.01033439929228813265e-7, 2.71155556874348757815e-5, 0.0012426609473880784386,
                   0.026532189526576123093, 0.29656057182850489123, 1.7848265399172913358,
                   5.4637849111641143699, 6.6579046435011037772)
_PPND16_FAR_DEN = (2.04426310338993978564e-15, 1.4215117583164458887e-7, 1.8463183175100546818e-5,
                   7.868691311456132591e-4, 0.0148753612908506148525, 0.13692988092273580531,
                   0.59983220655588793769, 1.0)


def _horner(coefs, x):
    acc = coefs[0]
    for c in coefs[1:]:
        acc = acc * x + c
    return acc


def ndtri(p):
    """Inverse standard normal CDF, vectorised over a numpy array or scalar."""
    p = np.asarray(p, dtype=float)
    q = p - 0.5
    out = np.empty_like(p)
    central = np.abs(q) <= 0.425
    r = 0.180625 - q * q
    out = np.where(central, q * _horner(_PPND16_CENTRAL_NUM, r) / _horner(_PPND16_CENTRAL_DEN, r), 0.0)
    tail_p = np.clip(np.where(q < 0, p, 1.0 - p), 1e-300, 1.0)
    rr = np.sqrt(-np.log(tail_p))
    near = _horner(_PPND16_NEAR_NUM, rr - 1.6) / _horner(_PPND16_NEAR_DEN, rr - 1.6)
    far = _horner(_PPND16_FAR_NUM, rr - 5.0) / _horner(_PPND16_FAR_DEN, rr - 5.0)
    tail = np.where(rr <= 5.0, near, far)
    out = np.where(central, out, np.where(q < 0, -tail, tail))
    out = np.where(p <= 0, -np.inf, np.where(p >= 1, np.inf, out))
    out = np.where(np.isnan(p), np.nan, out)
    return out if out.ndim else float(out)


# --- vectorised normal CDF ---------------------------------------------------

_ERFC = np.frompyfunc(math.erfc, 1, 1)


def norm_cdf_vec(z):
    """Standard normal CDF of a numpy array, from ``math.erfc`` (accurate in both tails)."""
    z = np.asarray(z, dtype=float)
    return 0.5 * _ERFC(-z / _SQRT2).astype(float)


# --- studentized range -------------------------------------------------------

_GL_INNER = np.polynomial.legendre.leggauss(96)
_GL_OUTER = np.polynomial.legendre.leggauss(128)


def _range_cdf_infinite_df(w, k):
    """P(range of k standard normals <= w) for an array w >= 0."""
    nodes, weights = _GL_INNER
    lo, hi = -9.0, 9.0
    z = 0.5 * (hi - lo) * nodes + 0.5 * (hi + lo)
    wz = 0.5 * (hi - lo) * weights
    phi = np.exp(-0.5 * z * z) / math.sqrt(2.0 * math.pi)
    cdf_z = norm_cdf_vec(z)
    w = np.atleast_1d(np.asarray(w, dtype=float))
    inner = cdf_z[None, :] - norm_cdf_vec(z[None, :] - w[:, None])
    inner = np.clip(inner, 0.0, 1.0)
    return np.clip(k * np.sum(wz * phi * inner ** (k - 1), axis=1), 0.0, 1.0)


def ptukey(q, k: int, df: float):
    """CDF of the studentized range statistic for ``k`` groups and ``df`` error
    degrees of freedom, vectorised over ``q``."""
    q = np.atleast_1d(np.asarray(q, dtype=float))
    out = np.full(q.shape, np.nan)
    ok = np.isfinite(q) & (q > 0)
    out[np.isfinite(q) & (q <= 0)] = 0.0
    out[np.isposinf(q)] = 1.0
    if k < 2 or not (df > 0) or not ok.any():
        return out
    qs = q[ok]
    if df > LARGE_DF:
        out[ok] = _range_cdf_infinite_df(qs, k)
        return out
    # Outer integral over s = sqrt(chi2_df / df), whose density is
    # df^(df/2) / (Gamma(df/2) 2^(df/2 - 1)) s^(df-1) exp(-df s^2 / 2).
    spread = 12.0 * math.sqrt(2.0 * df)
    s_lo = math.sqrt(max(df - spread, 0.0) / df)
    s_hi = math.sqrt((df + spread + 60.0) / df)
    nodes, weights = _GL_OUTER
    s = 0.5 * (s_hi - s_lo) * nodes + 0.5 * (s_hi + s_lo)
    ws = 0.5 * (s_hi - s_lo) * weights
    log_density = (0.5 * df * math.log(df) - math.lgamma(0.5 * df) - (0.5 * df - 1.0) * math.log(2.0)
                   + (df - 1.0) * np.log(s) - 0.5 * df * s * s)
    dens = np.exp(log_density) * ws
    grid = (qs[:, None] * s[None, :]).ravel()
    inner = _range_cdf_infinite_df(grid, k).reshape(len(qs), len(s))
    out[ok] = np.clip(inner @ dens, 0.0, 1.0)
    return out


def tukey_sf(q, k: int, df: float):
    """Upper tail P(Q > q) of the studentized range."""
    return 1.0 - ptukey(q, k, df)


def qtukey(p: float, k: int, df: float) -> float:
    """Quantile of the studentized range: q with P(Q <= q) = p.

    False position with the Illinois modification on a bracket that starts at
    [0, 8] and doubles until it holds the root; it keeps the bracket like
    bisection but needs about a quarter of the CDF evaluations."""
    if k < 2 or not (df > 0) or not (0.0 < p < 1.0):
        return math.nan

    def f(q: float) -> float:
        return float(ptukey(q, k, df)[0]) - p

    lo, f_lo = 0.0, -p
    hi = 8.0
    f_hi = f(hi)
    while f_hi < 0:
        lo, f_lo = hi, f_hi
        hi *= 2.0
        if hi > 1e4:
            return math.nan
        f_hi = f(hi)
    side = 0
    x = 0.5 * (lo + hi)
    for _ in range(200):
        x = (lo * f_hi - hi * f_lo) / (f_hi - f_lo)
        fx = f(x)
        if fx == 0.0 or abs(fx) < 1e-13 or hi - lo < 1e-10:
            break
        if fx < 0:
            lo, f_lo = x, fx
            if side == -1:
                f_hi *= 0.5
            side = -1
        else:
            hi, f_hi = x, fx
            if side == 1:
                f_lo *= 0.5
            side = 1
    return x