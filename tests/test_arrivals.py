"""Arrival sketches against exact figures, and which days are read."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from kigyo.operators.arrivals import arrival_trend, store_arrivals
from kigyo.schemas import TABLES


def test_stored_days_are_not_read_again(spark, scratch_dir):
    path = scratch_dir + "/arrivals"
    at = [dt.datetime(2024, 3, day, 10, tzinfo=dt.timezone.utc) for day in (1, 2, 3)]
    rows = [(i, 7, "news", time - dt.timedelta(minutes=30), None, None, None, None, time) for i, time in enumerate(at)]
    make = lambda rows: spark.createDataFrame(rows, TABLES["activities"])
    store_arrivals(make(rows[:2] + rows[:1]), path, "2024-03-01", "2024-03-02")
    stored = store_arrivals(make(rows[2:]), path, "2024-03-01", "2024-03-03")  # rows of stored days are gone by now
    found = arrival_trend(stored, "2024-03-02", "2024-03-03", days=2).orderBy("day").collect()
    assert [(row.day.day, row.arrivals, row.companies, row.p95_lag_minutes) for row in found] == [(2, 2, 1, 30.0), (3, 2, 1, 30.0)]
    assert store_arrivals(make([]), path + "-none", "2024-03-01", "2024-03-02").isEmpty()
