"""p-values as Column expressions.

Spark has no t, F or studentized range distribution. Tests first aggregate
down to one row per test; these Arrow-batched pandas UDFs then finish those
few rows on the executors. Inputs that make a test undefined (NULL, NaN,
non-positive degrees of freedom) give NULL.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sparkstudy.functions import special


def _clean(values) -> list:
    out = []
    for v in values:
        if v is None:
            out.append(None)
            continue
        v = float(v)
        out.append(None if math.isnan(v) else v)
    return out


@F.pandas_udf(DoubleType())
def _t_pvalue_udf(t: pd.Series, df: pd.Series, alternative: pd.Series) -> pd.Series:
    res = []
    for tv, dv, alt in zip(t.tolist(), df.tolist(), alternative.tolist()):
        if tv is None or dv is None or (isinstance(tv, float) and math.isnan(tv)) or not (dv == dv) or dv <= 0:
            res.append(None)
        else:
            res.append(special.t_pvalue(float(tv), float(dv), alt))
    return pd.Series(_clean(res), dtype="float64")


@F.pandas_udf(DoubleType())
def _f_pvalue_udf(f: pd.Series, df1: pd.Series, df2: pd.Series) -> pd.Series:
    res = []
    for fv, d1, d2 in zip(f.tolist(), df1.tolist(), df2.tolist()):
        if fv is None or d1 is None or d2 is None or not (fv == fv) or d1 <= 0 or d2 <= 0:
            res.append(None)
        else:
            res.append(special.f_sf(float(fv), float(d1), float(d2)))
    return pd.Series(_clean(res), dtype="float64")


@F.pandas_udf(DoubleType())
def _norm_sf_udf(z: pd.Series) -> pd.Series:
    return pd.Series(_clean([None if v is None or v != v else special.norm_sf(float(v)) for v in z.tolist()]),
                     dtype="float64")


@F.pandas_udf(DoubleType())
def _tukey_sf_udf(q: pd.Series, k: pd.Series, df: pd.Series) -> pd.Series:
    frame = pd.DataFrame({"q": q.astype("float64"), "k": k.astype("float64"), "df": df.astype("float64")})
    out = np.full(len(frame), np.nan)
    ok = frame.notna().all(axis=1) & (frame["k"] >= 2) & (frame["df"] > 0)
    for (kv, dv), part in frame[ok].groupby(["k", "df"]):
        out[part.index.to_numpy()] = special.tukey_sf(part["q"].to_numpy(), int(kv), float(dv))
    return pd.Series(_clean(out), dtype="float64")


@F.pandas_udf(DoubleType())
def _tukey_quantile_udf(p: pd.Series, k: pd.Series, df: pd.Series) -> pd.Series:
    cache: dict = {}
    res = []
    for pv, kv, dv in zip(p.tolist(), k.tolist(), df.tolist()):
        if pv is None or kv is None or dv is None or not (dv == dv) or kv < 2 or dv <= 0:
            res.append(None)
            continue
        key = (float(pv), int(kv), float(dv))
        if key not in cache:
            cache[key] = special.qtukey(*key)
        res.append(cache[key])
    return pd.Series(_clean(res), dtype="float64")


def t_pvalue(statistic: Column, df: Column, alternative: str = "two-sided") -> Column:
    """Student's t p-value: 'two-sided', 'less' (lower tail) or 'greater'."""
    if alternative not in ("two-sided", "less", "greater"):
        raise ValueError(f"unknown alternative {alternative!r}")
    return _t_pvalue_udf(statistic.cast("double"), df.cast("double"), F.lit(alternative))


def t_pvalue_by(statistic: Column, df: Column, alternative: Column) -> Column:
    """As :func:`t_pvalue`, with the alternative taken from a column."""
    return _t_pvalue_udf(statistic.cast("double"), df.cast("double"), alternative)


def f_pvalue(statistic: Column, df1: Column, df2: Column) -> Column:
    """Upper tail of Fisher's F."""
    return _f_pvalue_udf(statistic.cast("double"), df1.cast("double"), df2.cast("double"))


def normal_upper_tail(z: Column) -> Column:
    """Upper tail of the standard normal distribution."""
    return _norm_sf_udf(z.cast("double"))


def tukey_pvalue(q: Column, k: Column, df: Column) -> Column:
    """P(Q > q) for the studentized range with k groups and df error degrees of freedom."""
    return _tukey_sf_udf(q.cast("double"), k.cast("double"), df.cast("double"))


def tukey_quantile(p: float, k: Column, df: Column) -> Column:
    """The p-quantile of the studentized range (0.95 gives the 5% critical value)."""
    return _tukey_quantile_udf(F.lit(float(p)), k.cast("double"), df.cast("double"))


def verdict(p_value: Column, alpha: float = 0.05) -> Column:
    """True rejects the null hypothesis (p <= alpha); NULL when p is undefined."""
    return F.when(p_value.isNull(), F.lit(None).cast("boolean")).otherwise(p_value <= F.lit(alpha))
