"""Statistical operators: iterative sigma clipping and pairwise correlation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtrail.sources.store import checkpoint_base


#: Share of a mean by which sums of doubles may be off.
ROUNDING = 1e-12


def sigma_clipped_means(values: DataFrame, keys: Sequence[str], value: str = "value",
                        k: float = 3.0, min_n: int = 3) -> DataFrame:
    """Per group, repeatedly drop values more than `k` population standard
    deviations from the mean of the kept values until a round drops nothing.

    Groups with fewer than `min_n` kept values, or with equal ones, are never
    clipped, and a distance within rounding of the limit doesn't exceed it.  Returns
    keys, mean, n_kept, n_removed and rounds (rounds that dropped a value).

    Each round is one aggregation and one join over the values of the groups
    that are still changing; a group that drops nothing is finished and
    leaves the loop, so later rounds touch only a shrinking remainder.  The
    remainder is checkpointed every round to keep the lineage short.
    """
    checkpoint_base(values.sparkSession)
    keys = list(keys)
    base = values.select(*keys, F.col(value).alias("v"))
    totals = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_total"))
    active = base
    finished = []
    rounds = 0
    while True:
        stats = active.groupBy(*keys).agg(
            F.avg("v").alias("m"), F.stddev_pop("v").alias("s"), F.count(F.lit(1)).alias("n"),
            (F.max("v") > F.min("v")).alias("spread"))
        flagged = active.join(stats, keys).withColumn(
            "drop", (F.col("n") >= min_n) & F.col("spread")
            & (F.abs(F.col("v") - F.col("m")) > F.lit(k) * F.col("s") + F.lit(ROUNDING) * F.abs("m")))
        per_group = flagged.groupBy(*keys).agg(
            F.first("m").alias("m"), F.first("n").alias("n"),
            F.count_if("drop").alias("n_drop"))
        finished.append(per_group.where(F.col("n_drop") == 0).select(
            *keys, F.col("m").alias("mean"), F.col("n").alias("n_kept"),
            F.lit(rounds).alias("rounds")).checkpoint())
        changing = per_group.where(F.col("n_drop") > 0).select(*keys)
        active = flagged.where(~F.col("drop")).join(changing, keys, "left_semi").select(
            *keys, "v").checkpoint()
        rounds += 1
        if active.isEmpty():
            break
    done = finished[0]
    for part in finished[1:]:
        done = done.unionByName(part)
    return done.join(totals, keys).select(
        *keys, "mean", "n_kept", (F.col("n_total") - F.col("n_kept")).alias("n_removed"),
        F.col("rounds").cast("int").alias("rounds"))


def _comoment_partials(members: list[str], cols: list[str]):
    """Per-partition co-moment sums of every member pair, as a pandas iterator.

    For masks M (1 where a member has a value) and centred values X (0 where
    missing), the pair sums over common times are matrix products: counts
    M'M, sums X'M, cross products X'X and squares (X*X)'M.  Each partition
    emits one row per pair, however many times it holds.
    """
    import numpy as np
    import pandas as pd

    k = len(members)
    iu = np.triu_indices(k, 1)

    def run(batches):
        n = np.zeros((k, k))
        sx = np.zeros((k, k))
        sxy = np.zeros((k, k))
        sxx = np.zeros((k, k))
        for pdf in batches:
            vals = pdf[cols].to_numpy(dtype="float64", na_value=np.nan)
            mask = ~np.isnan(vals)
            x = np.where(mask, vals, 0.0)
            m = mask.astype("float64")
            n += m.T @ m
            sx += x.T @ m
            sxy += x.T @ x
            sxx += (x * x).T @ m
        a, b = iu
        yield pd.DataFrame({
            "a": np.asarray(members, dtype=object)[a], "b": np.asarray(members, dtype=object)[b],
            "n": n[a, b], "sx": sx[a, b], "sy": sx[b, a], "sxy": sxy[a, b],
            "sxx": sxx[a, b], "syy": sxx[b, a],
        })

    return run


def pairwise_correlation(series: DataFrame, key: str, members: Sequence[str], ts: str = "hour_ts",
                         value: str = "mean", min_common: int = 1) -> DataFrame:
    """Pearson correlation of every pair of a fixed member list over common times.

    The series is centred per member (correlation does not change, rounding
    shrinks) and pivoted to one column per member; the member list is fixed,
    so the width is bounded.  Each task reduces its rows to co-moment sums
    per pair with numpy, and one small aggregation adds the partial sums.
    No row per time and pair is ever produced.  r is null when either side
    has zero variance over the common times.
    """
    members = sorted(set(members), key=lambda s: s.encode("utf-8"))
    cols = [f"m{i}" for i in range(len(members))]
    shift = series.groupBy(key).agg(F.avg(value).alias("shift"))
    centred = series.join(shift, key).select(key, ts, (F.col(value) - F.col("shift")).alias("x"))
    wide = centred.groupBy(ts).pivot(key, members).agg(F.first("x"))
    wide = wide.select(*[F.col(f"`{m}`").cast("double").alias(c) for m, c in zip(members, cols)])
    schema = ("a string, b string, n double, sx double, sy double, sxy double, "
              "sxx double, syy double")
    partial = wide.mapInPandas(_comoment_partials(members, cols), schema)
    tot = partial.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in
                                          ("n", "sx", "sy", "sxy", "sxx", "syy")])
    n, sx, sy = F.col("n"), F.col("sx"), F.col("sy")
    cov = n * F.col("sxy") - sx * sy
    vx = n * F.col("sxx") - sx * sx
    vy = n * F.col("syy") - sy * sy
    tiny = F.lit(1e-12)
    ok = (vx > tiny * n * F.col("sxx")) & (vy > tiny * n * F.col("syy")) & (n >= 2)
    return tot.where(n >= min_common).select(
        F.col("a").alias(f"{key}_a"), F.col("b").alias(f"{key}_b"),
        n.cast("bigint").alias("n_common"),
        F.when(ok, cov / F.sqrt(vx * vy)).alias("r"))
