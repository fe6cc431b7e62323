"""Loading the serving tables: outcomes of single rows, and a whole load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kigyo.operators.serving import SERVING_TABLES
from kigyo.plans.serving import load_table, serving_load
from kigyo.sources.tables import table_path
from tests.conftest import data_root

NOON = dt.datetime(2024, 6, 1, 12, tzinfo=dt.timezone.utc)


def _activity(activity_id, company_id, hours=0, **other):
    row = dict(activity_id=activity_id, company_id=company_id, activity_type="news", activity_date=NOON, title=None, source_url=None,
               signal_strength=None, raw_payload=None, created_at=NOON + dt.timedelta(hours=hours))
    return {**row, **other}


def test_outcome_of_each_row(spark, scratch_dir):
    rows = [
        _activity(1, 7, title="old"), _activity(1, 7, hours=1, title="new"), _activity(1, 8, hours=2),
        _activity(2, None), _activity(3, 8, activity_type="x" * 51), _activity(4, 8), _activity(None, 7),
        _activity(5, 7, activity_type="x" * 50, source_url="u" * 1001, raw_payload="{", signal_strength=0.5),
        _activity(6, 7, source_url="u" * 1000, raw_payload='{"a": 1}'), _activity(6, 7, source_url="u" * 1000, raw_payload='{"a": 1}'),
    ]
    table = SERVING_TABLES["activities"]
    source = spark.createDataFrame([tuple(row[c] for c in table.schema.names) for row in rows], table.schema)
    companies = spark.createDataFrame([(7,)], "company_id long")
    loaded, rejected = load_table(source, "activities", scratch_dir + "/one_table", companies)
    found = {row.activity_id: (row.title, row.source_url, row.raw_payload, row.signal_strength) for row in loaded.collect()}
    assert found == {1: ("new", None, None, 0.0), 5: (None, None, None, 0.5), 6: (None, "u" * 1000, '{"a": 1}', 0.0)}
    assert loaded.count() == 3
    assert sorted((row.activity_id or 0, row.outcome) for row in rejected.collect()) == [
        (0, "invalid"), (1, "orphan"), (1, "repeated"), (2, "invalid"), (3, "invalid"), (4, "orphan"), (6, "repeated"),
    ]


def test_company_texts_that_do_not_fit(spark, scratch_dir):
    table = SERVING_TABLES["companies"]
    base = dict.fromkeys(table.schema.names) | {"created_at": NOON, "updated_at": NOON}
    rows = [
        base | {"company_id": 1, "company_name": "株" * 500, "corporate_number": "", "postal_code": "123-45678"},
        base | {"company_id": 2, "company_name": "株" * 501}, base | {"company_id": 3},
    ]
    source = spark.createDataFrame([tuple(row.values()) for row in rows], table.schema)
    loaded, rejected = load_table(source, "companies", scratch_dir + "/companies_only")
    assert [(row.company_id, row.corporate_number, row.postal_code) for row in loaded.collect()] == [(1, None, None)]
    assert {(row.company_id, row.outcome) for row in rejected.collect()} == {(2, "invalid"), (3, "invalid")}


def test_a_second_load_gives_the_same_tables(spark, scratch_dir):
    first, second = scratch_dir + "/load_1", scratch_dir + "/load_2"
    report = serving_load(spark, data_root("odd"), target=first)
    assert sorted(report.collect()) == sorted(serving_load(spark, data_root("odd"), target=second).collect())
    for name in SERVING_TABLES:
        a, b = (spark.read.parquet(table_path(folder, name)) for folder in (first, second))
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
        key = SERVING_TABLES[name].key
        assert a.groupBy(*key).count().filter(F.col("count") > 1).isEmpty()
