"""Jobs on tables without rows."""

from __future__ import annotations

import pytest

from kigyo.plans import crawl, intent
from kigyo.schemas import TABLES


@pytest.fixture(scope="module")
def empty_root(spark, scratch_dir):
    for name in ("crawl_lines", "companies", "activities", "headcounts"):
        spark.createDataFrame([], TABLES[name]).write.parquet(f"{scratch_dir}/empty/{name}.parquet")
    spark.createDataFrame([], TABLES["deals"]).write.parquet(f"{scratch_dir}/empty/deals.parquet")
    return f"{scratch_dir}/empty"


def test_routing_no_records(spark, empty_root):
    routed = crawl.quarantine_routing(spark, empty_root)
    assert routed.columns[-2:] == ["route", "errors"] and routed.isEmpty()


def test_nothing_to_learn_from_is_an_error(spark, empty_root):
    with pytest.raises(ValueError, match="at least one company"):
        intent.intent_model_training(spark, empty_root)
