"""Per-series ARIMA(p, 1, q) forecasts without constant, fitted by the
Hannan–Rissanen two-stage regression.

Nothing here sorts a whole series in one task. Rows are numbered with
``number_rows`` (quantile ranges of the time key), each row's window of the
last K values is assembled by sending every value to the K anchors that need
it and regrouping on (series, anchor), and the regressions reduce to normal
equation sums per series (partial aggregates). Only one row per series, a few
dozen numbers, reaches Python to solve and forecast.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineqa.operators.sequence import number_rows


def lag_windows(numbered: DataFrame, by: str, t: str, value: str, width: int) -> DataFrame:
    """(by, t, w) where w[k] is the value at t - k for k < width; rows without a full window are dropped."""
    sent = numbered.select(by, F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("_k"),
                           F.col(t).alias("_src"), F.col(value).cast("double").alias("_v"))
    sent = sent.withColumn("_anchor", F.col("_src") + F.col("_k"))
    grouped = sent.groupBy(by, "_anchor").agg(F.map_from_entries(F.collect_list(F.struct("_k", "_v"))).alias("_m"))
    full = grouped.where(F.size("_m") == width)
    return full.select(by, F.col("_anchor").alias(t),
                       F.array(*[F.col("_m")[k] for k in range(width)]).alias("w"))


def _design(w, p: int, q: int, m: int, phi=None):
    """Expressions for d_{t-i} and, when phi is given, e_{t-j} from the window of y values."""
    d = [w[i] - w[i + 1] for i in range(m + q + 1)]
    if phi is None:
        return d, None
    e = []
    for j in range(q + 1):
        fit = sum((phi[k] * d[j + k + 1] for k in range(m)), F.lit(0.0))
        e.append(d[j] - fit)
    return d, e


def _normal_sums(df: DataFrame, by: str, xs: list, y) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, a in enumerate(xs):
        aggs.append(F.sum(a * y).alias(f"xy_{i}"))
        for j in range(i, len(xs)):
            aggs.append(F.sum(a * xs[j]).alias(f"xx_{i}_{j}"))
    return df.groupBy(by).agg(*aggs)


def _solve(row, k: int):
    a = np.zeros((k, k))
    b = np.zeros(k)
    for i in range(k):
        b[i] = row[f"xy_{i}"]
        for j in range(i, k):
            a[i, j] = a[j, i] = row[f"xx_{i}_{j}"]
    if not np.all(np.isfinite(a)) or np.linalg.matrix_rank(a) < k:
        return None
    return np.linalg.solve(a, b)


def _solve_frame(sums: DataFrame, by: str, k: int, name: str) -> DataFrame:
    schema = f"{by} string, {name} array<double>"

    def run(batches):
        for pdf in batches:
            out = []
            for _, row in pdf.iterrows():
                coef = _solve(row, k) if row["_n"] >= k + 1 else None
                out.append({by: row[by], name: None if coef is None else [float(c) for c in coef]})
            yield pd.DataFrame(out, columns=[by, name])

    return sums.mapInPandas(run, schema)


def fit_forecast(series: DataFrame, by: str, ts: str, tie: str, value: str, p: int, q: int, steps: int,
                 min_points: int = 3) -> DataFrame:
    """Per series: n_points, last_ts, last value and the ``steps`` forecasts of
    an ARIMA(p, 1, q) model (NULL coefficients mean the last value is repeated)."""
    m = max(p, q) + 3
    width = m + q + 2
    numbered = number_rows(series, [by], [ts, tie], name="_t")
    stats = numbered.groupBy(by).agg(F.count(F.lit(1)).alias("n_points"), F.max(ts).alias("last_ts"))
    windows = lag_windows(numbered, by, "_t", value, width)
    w = F.col("w")
    d, _ = _design(w, p, q, m)
    stage1 = _normal_sums(windows, by, d[1:m + 1], d[0])
    phi = _solve_frame(stage1, by, m, "phi")
    with_phi = windows.join(phi.where(F.col("phi").isNotNull()), by)
    d, e = _design(w, p, q, m, [F.col("phi")[k] for k in range(m)])
    stage2 = _normal_sums(with_phi, by, [*d[1:p + 1], *e[1:q + 1]], d[0])
    coef = _solve_frame(stage2, by, p + q, "coef")
    last_state = with_phi.join(stats, by).where(F.col("_t") == F.col("n_points")).select(
        by, F.array(*d[:p]).alias("last_d"), F.array(*e[:q]).alias("last_e"))
    last_value = numbered.join(stats, by).where(F.col("_t") == F.col("n_points")).select(
        by, F.col(value).cast("double").alias("last_y"))
    model = (stats.join(last_value, by).join(coef, by, "left").join(last_state, by, "left"))
    schema = f"{by} string, n_points long, last_ts timestamp_ntz, last_y double, forecast array<double>"

    def run(batches):
        for pdf in batches:
            out = []
            for _, row in pdf.iterrows():
                y = float(row["last_y"])
                c = row["coef"]
                usable = (row["n_points"] >= min_points and c is not None and row["last_d"] is not None
                          and np.all(np.isfinite(np.asarray(c, dtype=float))))
                if not usable:
                    fc = [y] * steps
                else:
                    a, b = np.asarray(c[:p], float), np.asarray(c[p:], float)
                    hist_d = list(np.asarray(row["last_d"], float))
                    hist_e = list(np.asarray(row["last_e"], float))
                    fc, level = [], y
                    for _h in range(steps):
                        dh = float(a @ np.asarray(hist_d[:p]) + b @ np.asarray(hist_e[:q]))
                        level += dh
                        fc.append(level)
                        hist_d = [dh, *hist_d][:p]
                        hist_e = [0.0, *hist_e][:q]
                out.append({by: row[by], "n_points": int(row["n_points"]), "last_ts": row["last_ts"],
                            "last_y": y, "forecast": fc})
            yield pd.DataFrame(out, columns=[by, "n_points", "last_ts", "last_y", "forecast"])

    return model.mapInPandas(run, schema)
