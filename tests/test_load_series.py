"""The load curve against a plain loop, and the approximate threshold power against exact percentiles."""

import datetime as dt
import random

import numpy as np
import pytest

from stridelake.operators import load as L
from stridelake.sources.schemas import SAMPLES


def test_load_curve_equals_sequential_recurrence_over_long_history(spark):
    rng = random.Random(7)
    start = dt.date(2025, 1, 1)
    days = 400
    tss = [round(rng.uniform(0, 150), 1) if rng.random() < 0.6 else 0.0 for _ in range(days)]
    rows = [(9, start + dt.timedelta(days=i), t) for i, t in enumerate(tss)]
    got = L.load_curve(spark.createDataFrame(rows, "athlete_id long, date date, tss double")).orderBy("date").collect()
    atl, atls, ctls = tss[0], [], []
    for i, t in enumerate(tss):
        atl = t if i == 0 else atl * 0.75 + t * 0.25
        atls.append(atl)
        window = tss[max(0, i - 41) : i + 1]
        ctls.append(sum(window) / len(window))
    def on_tie(x):
        return abs(x * 10 - np.floor(x * 10) - 0.5) < 1e-6

    for r, a, c in zip(got, atls, ctls):
        # Only a value within float noise of a rounding tie may round the other way.
        assert r.atl == float(np.round(a, 1)) or on_tie(a)
        assert r.ctl == float(np.round(c, 1)) or on_tie(c)


def test_acute_load_follows_the_recurrence_over_long_histories(spark):
    start, series = dt.date(2015, 11, 1), [float((k * 37) % 101) for k in range(3650)]
    daily = spark.createDataFrame([(1, start + dt.timedelta(days=k), x) for k, x in enumerate(series)], "athlete_id long, date date, tss double")
    got = [r._atl for r in L.with_acute_load(daily.repartition(3)).orderBy("date").collect()]
    want = [series[0]]
    for x in series[1:]:
        want.append(0.75 * want[-1] + 0.25 * x)
    assert got == want
