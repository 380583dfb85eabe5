"""The global retrain chain against a plain pandas recomputation, given the fitted centres."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd

from conftest import data_dir
from thermoloop.operators import catalog as C
from thermoloop.operators import clustering as K
from thermoloop.sources.tables import read_table

AS_OF = dt.datetime(2026, 3, 25, tzinfo=dt.timezone.utc)
SCEN = ["device_id", "version_ts", "slot"]


def _rows(df, key):
    return df.toPandas().sort_values(key).reset_index(drop=True)


def test_catalog_chain_matches_pandas(spark):
    d = data_dir("sf0.01")
    training = K.scored_runs(read_table(spark, d, "heating_runs")).cache()
    catalog = read_table(spark, d, "plan_catalog")
    centers = K.fit_centers(spark, training).cache()
    cs = centers.toPandas().sort_values("cluster_id")

    # Centres and their published rounding: floor(x + 0.5).
    cc = _rows(K.cluster_centers(centers), ["cluster_id"])
    assert (cc.round_out_temp_diff == np.floor(cc.out_temp_diff + 0.5)).all()
    assert (cc.round_temp_diff == np.floor(cc.temp_diff + 0.5)).all()

    # Assignment: nearest centre, ties to the lower id, with its distance.
    t = training.toPandas()
    d2 = np.stack([(t.out_temp_diff - r.out_temp_diff) ** 2 + (t.temp_diff - r.temp_diff) ** 2 for r in cs.itertuples()], axis=1)
    t["cluster_id"] = cs.cluster_id.to_numpy()[d2.argmin(axis=1)]
    t["distance"] = np.sqrt(d2.min(axis=1))
    got = K.kmeans_assign(training, centers).toPandas().merge(t, on=["device_id", "start_ts", "version_ts", "slot"], suffixes=("", "_exp"))
    assert len(got) == len(t)
    assert (got.cluster_id == got.cluster_id_exp).all()
    assert np.allclose(got.distance, got.distance_exp)

    # Truncated means, winners (ties to older version, then lower slot), fallback.
    m = t.groupby(SCEN + ["cluster_id"]).agg(runs=("score", "size"), score_sum=("score", "sum")).reset_index()
    m["mean_score"] = [int(math.trunc(s / n)) if abs(s) < 2**52 else None for s, n in zip(m.score_sum, m.runs)]
    assigned = K.kmeans_assign(training, centers)
    means = C.scenario_mean_score(assigned)
    gm = _rows(means, SCEN + ["cluster_id"])
    em = m.sort_values(SCEN + ["cluster_id"]).reset_index(drop=True)
    assert gm[["runs", "score_sum", "mean_score"]].astype("int64").equals(em[["runs", "score_sum", "mean_score"]].astype("int64"))
    best_exp = m.sort_values(["device_id", "cluster_id", "mean_score", "version_ts", "slot"]).groupby(["device_id", "cluster_id"]).head(1)
    best = C.best_scenario_per_cluster(means)
    gb = _rows(best, ["device_id", "cluster_id"])
    eb = best_exp.sort_values(["device_id", "cluster_id"]).reset_index(drop=True)
    assert list(gb.slot) == list(eb.slot) and list(gb.mean_score) == list(eb.mean_score)
    fb_exp = eb.groupby("device_id").mean_score.max() + 10
    fb = C.fallback_score(best).toPandas().set_index("device_id").fallback
    assert fb.sort_index().tolist() == fb_exp.sort_index().tolist()

    # Merge and one row per (device, slot) at as_of.
    winners = C.winners_with_centers(best, K.cluster_centers(centers))
    merged = C.catalog_merge(catalog, winners, C.fallback_score(best))
    version = _rows(C.reversion_catalog(merged, AS_OF), ["device_id", "slot"])
    cat = catalog.toPandas()
    cat = cat[cat.device_id.isin(fb_exp.index)]
    w = eb.merge(cc[["cluster_id", "round_out_temp_diff", "round_temp_diff"]], on="cluster_id")
    rows = []
    for r in cat.itertuples():
        hits = w[(w.device_id == r.device_id) & (w.version_ts == r.version_ts) & (w.slot == r.slot)]
        if len(hits):
            for h in hits.itertuples():
                rows.append((r.device_id, r.slot, True, h.mean_score, r.version_ts, h.cluster_id, h.round_out_temp_diff, h.round_temp_diff))
        else:
            rows.append((r.device_id, r.slot, False, fb_exp[r.device_id], r.version_ts, r.group_id, r.out_temp_diff, r.temp_diff))
    e = pd.DataFrame(rows, columns=["device_id", "slot", "won", "score", "version_ts", "group_id", "out", "temp"])
    e["g_null"] = e.group_id.isna()
    e = e.sort_values(["device_id", "slot", "won", "score", "version_ts", "g_null", "group_id"], ascending=[True, True, False, True, False, True, True])
    e = e.groupby(["device_id", "slot"]).head(1).sort_values(["device_id", "slot"]).reset_index(drop=True)
    assert len(version) == len(e)
    assert list(version.score) == list(e.score)
    assert [None if pd.isna(x) else int(x) for x in version.group_id] == [None if pd.isna(x) else int(x) for x in e.group_id]
    assert [None if pd.isna(x) else int(x) for x in version.temp_diff] == [None if pd.isna(x) else int(x) for x in e.temp]
