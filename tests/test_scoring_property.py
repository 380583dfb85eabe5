"""run_score equals a literal per-run Python model on random readings (made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from thermoloop.operators import scoring as S
from thermoloop.operators import windows as W
from thermoloop.schemas import HEATING_RUNS, SENSOR_READINGS, CostRules

UTC = dt.timezone.utc
BASE = 1_760_000_400  # an hour boundary (epoch seconds)
TEMP, BOILER = "ti0A0001", "bs0B0002"
RULES = [CostRules(), CostRules(window_s=1800), CostRules(window_s=7200, set_point_scale=11, miss_charge_s=9)]
DEVICES = ["0000000a", "0000000b"]


def ts(sec: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(sec, UTC)


run_st = st.tuples(st.sampled_from(DEVICES), st.integers(-40, 3640), st.sampled_from([195, 200, 205]))
reading_st = st.tuples(
    st.sampled_from(DEVICES),
    st.sampled_from([TEMP, BOILER, BOILER]),
    st.integers(-45, 10900),
    st.sampled_from(["0000001", "0000002"]),
    st.one_of(st.none(), st.integers(0, 3), st.integers(1940, 2060), st.integers(2140, 2260)),
    st.sampled_from([0, 60]),
)


def model(runs, readings, rules):
    """Literal reading of the cost rules, one run at a time."""
    keyed = {}
    for dev, sensor, t, suffix, value, loaded in readings:
        key = (dev, sensor, t, suffix)
        cand = (loaded, -1 if value is None else 1, value if value is not None else 0, value)
        if key not in keyed or cand[:3] > keyed[key][:3]:
            keyed[key] = cand
    out = {}
    for dev, start, set_temp in set(runs):
        target = set_temp * rules.set_point_scale
        win = [(s, t, suffix, c[3]) for (d, s, t, suffix), c in keyed.items() if d == dev and start <= t < start + rules.window_s and c[3] is not None]
        temps = [(t, v) for s, t, _, v in win if s == TEMP]
        boiler = [(t, v) for s, t, _, v in win if s == BOILER]
        peak = max((v for _, v in temps), default=None)
        hits = [t - start for t, v in temps if v >= target]
        ttt = max(hits) if hits else rules.miss_charge_s
        on_time = sum(1 for _, v in boiler if v == 1)
        pairs = [(a, b) for a in boiler for b in boiler if a[1] == 1 and b[1] != 1 and b[0] == a[0] - 1]
        starts, overflows = len(pairs), sum(1 for _, b in pairs if b[1] == 2)
        score = None
        if peak is not None:
            score = 600 * starts + 2 * on_time + 150 * abs(peak - target) + (3600 if overflows else 0) + ttt
        out[(dev, start)] = (starts, on_time, overflows, peak, ttt, score)
    return out


@pytest.mark.parametrize("strategy", ["broadcast", "shuffle"])
@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rules=st.sampled_from(RULES), runs=st.lists(run_st, min_size=1, max_size=4), readings=st.lists(reading_st, min_size=0, max_size=60))
def test_run_score_matches_model(spark, monkeypatch, strategy, rules, runs, readings):
    monkeypatch.setattr(W, "BROADCAST_RUN_HOURS", W.BROADCAST_RUN_HOURS if strategy == "broadcast" else 0)
    # Keep one set point per run key, as copies of a run are identical.
    runs = list({(d, s): (d, s, t) for d, s, t in runs}.values())
    version = ts(BASE - 86400)
    run_rows = [(d, ts(BASE + s), version, "0000001", t, 1, 1, None, ts(BASE)) for d, s, t in runs]
    run_rows += run_rows[:1]  # an exact copy
    reading_rows = [(d, sensor, ts(BASE + t), suffix, v, ts(BASE + 7200 + lo)) for d, sensor, t, suffix, v, lo in readings]
    got = {
        (r["device_id"], int(r["start_ts"].replace(tzinfo=UTC).timestamp()) - BASE): (
            r["starts"], r["on_time"], r["overflows"], r["peak"], r["time_to_target"], r["score"]
        )
        for r in S.run_score(spark.createDataFrame(run_rows, HEATING_RUNS), spark.createDataFrame(reading_rows, SENSOR_READINGS), costs=rules).collect()
    }
    expected = model(runs, readings, rules)
    assert got == expected
