"""Changes of shop platforms among irregular and mistaken sightings, on rows made up here."""

from __future__ import annotations

import datetime as dt

from kigyo.operators.platforms import ec_switch_score, platform_spells
from kigyo.plans import deals
from kigyo.schemas import TABLES
from tests.conftest import data_root

DAY = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)


def _detections(spark, shops: dict[int, str]):
    """One sighting every ten days, named by a letter; ``-`` is a check that found nothing."""
    names = {"a": "Alpha ", "A": "alpha", "b": "beta", "c": "custom", "-": None}
    rows = [
        (company * 100 + i, company, DAY + dt.timedelta(days=10 * i), None, names[x])
        for company, seen in shops.items() for i, x in enumerate(seen)
    ]
    return spark.createDataFrame(rows + rows[:3], TABLES["platform_detections"])


def test_one_mistaken_sighting_is_no_change(spark):
    shops = {1: "aA-a", 2: "aabaa", 3: "aa-b-b", 4: "aabcaa", 5: "ab", 6: "baaabb", 7: "--", 8: "aabcbb"}
    found = {}
    for row in platform_spells(_detections(spark, shops)).orderBy("company_id", "since").collect():
        since, until = ((day - DAY.date()).days // 10 for day in (row.since, row.until))
        found.setdefault(row.company_id, []).append((row.platform, since, until))
    assert found == {
        1: [("alpha", 0, 3)], 2: [("alpha", 0, 4)], 3: [("alpha", 0, 1), ("beta", 3, 5)], 4: [("alpha", 0, 5)],
        6: [("alpha", 1, 3), ("beta", 4, 5)], 8: [("alpha", 0, 1), ("beta", 4, 5)],
    }


def test_scores_of_stored_shops(spark):
    rows = deals.ec_switch_score(spark, data_root("sf0.1")).collect()
    assert len({row.company_id for row in rows}) == len(rows) > 1000
    assert all(0 <= row.rule_score <= 1 and 0 <= row.learned_score <= 1 for row in rows)


def test_without_any_change_nothing_is_learned(spark):
    companies = spark.createDataFrame([(1,) + (None,) * 16], TABLES["companies"])
    activities = spark.createDataFrame([], TABLES["activities"])
    row, = ec_switch_score(companies, activities, _detections(spark, {1: "a" * 15, 9: "aa"})).collect()
    assert (row.company_id, row.platform, row.past_changes, row.rule_score, row.learned_score) == (1, "alpha", 0, 0.0, None)
    assert ec_switch_score(companies, activities, _detections(spark, {1: "-"}).limit(0)).isEmpty()
