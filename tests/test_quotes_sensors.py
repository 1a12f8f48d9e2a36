"""Quote and sensor jobs: stated laws on the test tables and on built rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest

from topiq.operators import quotes as q
from topiq.operators import series as ser
from topiq.plans import sensors
from topiq.sources.tables import read_table


@pytest.fixture(scope="module")
def big_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_groups_positions_and_gains(spark, big_dir):
    loaded = q.load_quotes(read_table(spark, big_dir, "quotes")).cache()
    periods = q.quote_periods(loaded)
    groups = q.ticker_groups(loaded, periods, seed=7).cache()
    first = {r["period_no"]: r["first_day"] for r in periods.collect()}
    on_first = {}
    for r in loaded.select("ticker", "date").collect():
        on_first.setdefault(r["date"], set()).add(r["ticker"])
    by_period = {}
    for r in groups.collect():
        by_period.setdefault(r["period_no"], []).append(r)
    for p, rows in by_period.items():
        assert {r["ticker"] for r in rows} == on_first[first[p]]
        n = len(rows)
        k, m = divmod(n, 10)
        sizes = [sum(1 for r in rows if r["grp"] == g) for g in range(10)]
        assert sizes == [k + 1] * m + [k] * (10 - m)
        for g in range(10):
            seqs = sorted(r["seq"] for r in rows if r["grp"] == g)
            assert seqs == list(range(1, len(seqs) + 1))
    again = sorted(map(tuple, q.ticker_groups(loaded, periods, seed=7).collect()))
    assert again == sorted(map(tuple, groups.collect()))
    pos = q.open_positions(loaded, periods, groups).collect()
    for r in pos:
        qty = min(40000, 100 * math.floor(5000 / r["open"] / 100))
        assert r["qty"] == qty > 0 and abs(r["balance"] - (5000 - qty * r["open"])) < 1e-9
    gains = q.period_gains(loaded, periods, q.open_positions(loaded, periods, groups)).collect()
    assert len(gains) == len(first)
    for r in gains:
        assert abs(r["gain"] - (r["value"] - 50000)) < 1e-6
        assert abs(r["gain_pct"]) <= abs(100 * r["gain"] / 50000) + 1e-9


def test_load_quotes_rules(spark):
    rows = [("AAAA", "2024-01-02", 1.0, 2.0, 0.5, 1.5, 10), ("AAAA", "2024-01-02", 1.0, 2.0, 0.5, 1.5, 10),
            ("BBBB", "2024-01-02", 1.0, 2.0, 0.5, 1.5, 10), ("BBBB", "2024-01-02", 1.1, 2.0, 0.5, 1.5, 10),
            ("CCCC", "2024-02-30", 1.0, 2.0, 0.5, 1.5, 10), ("  ", "2024-01-03", 1.0, 2.0, 0.5, 1.5, 10),
            ("dddd", "2024-01-03", None, 1.0, 2.0, 1.5, None)]
    df = spark.createDataFrame(rows, "ticker string, date string, open double, high double, "
                                     "low double, close double, volume bigint")
    got = {(r["ticker"], r["date"]) for r in q.load_quotes(df).collect()}
    assert got == {("AAAA", dt.date(2024, 1, 2)), ("dddd", dt.date(2024, 1, 3))}
    bad = {r["reason"] for r in q.quote_quarantine(df).collect()}
    assert bad == {"bad_ticker_or_date", "conflicting_bars"}
    wl = spark.createDataFrame([(" aaaa ",), ("AAAA",), (None,), ("",), ("ZZZZ",)], "symbol string")
    assert {r["ticker"] for r in q.watchlist_quotes(q.load_quotes(df), wl).collect()} == {"AAAA"}
    assert {r["symbol"] for r in q.unquoted_symbols(q.load_quotes(df), wl).collect()} == {"ZZZZ"}


def test_readings_corrections_and_fill(spark):
    t = dt.datetime(2024, 1, 1, 0, 0)
    rows = [(1, t, 10.0, t), (1, t, 12.0, t + dt.timedelta(hours=30)),
            (1, t + dt.timedelta(minutes=5), None, t + dt.timedelta(minutes=6)),
            (1, t + dt.timedelta(hours=3), 20.0, t + dt.timedelta(hours=3)),
            (2, t + dt.timedelta(hours=1), None, t + dt.timedelta(hours=1))]
    df = spark.createDataFrame(rows, "series_id bigint, ts timestamp, value double, received_at timestamp")
    hm = {(r["series_id"], r["hour"]): r for r in ser.hourly_mean(ser.latest_readings(df)).collect()}
    assert hm[(1, t)]["mean"] == 12.0 and hm[(1, t)]["n"] == 2 and hm[(1, t)]["n_null"] == 1
    filled = ser.hourly_filled(ser.hourly_mean(ser.latest_readings(df))).collect()
    f1 = sorted((r["hour"], r["value"], r["filled"]) for r in filled if r["series_id"] == 1)
    assert [v for _, v, _ in f1] == [12.0, 12.0, 12.0, 20.0]
    assert [f for _, _, f in f1] == [False, True, True, False]
    assert not any(r["series_id"] == 2 for r in filled)


def test_linear_fit_is_least_squares(spark, sf_dir):
    rows = sensors.linear_fit(spark, sf_dir).collect()
    assert abs(sum(r["residual"] for r in rows)) < 1e-6 * len(rows) * 100
    lags = {(r["series_id"], r["hour"]): r["lags"]
            for r in sensors.autoregression_lags(spark, sf_dir).collect()}
    X = np.array([[1.0] + lags[(r["series_id"], r["hour"])][:3] for r in rows])
    y = np.array([r["value"] for r in rows])
    b = np.linalg.lstsq(X, y, rcond=None)[0]
    assert np.allclose(rows[0]["b"], b, rtol=1e-6, atol=1e-6)
