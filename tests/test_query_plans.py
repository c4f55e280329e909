"""Check that physical plans include the optimizations needed for large inputs."""

import re

import pytest

from fanpulse.queries import catalogue
from tests.support import physical_plan, sample_dir


@pytest.fixture
def plan(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return lambda name: physical_plan(catalogue()[name](spark, sample_dir("sf0.001")))


def test_dashboard_filters_are_pushed_down(plan):
    (pushed_filters,) = re.findall(
        r"PushedFilters: \[(.*)\], ReadSchema", plan("select_tweets")
    )
    assert "In(lang, [fr,pt])" in pushed_filters
    assert "IsNull(is_retweet_id)" in pushed_filters


@pytest.mark.parametrize(
    ("name", "scans"), [("overview_report", 1), ("engagement_report", 2)]
)
def test_report_shares_scan_across_panels_and_reads_text_column_once(plan, name, scans):
    schemas = re.findall(r"ReadSchema: (.*)", plan(name))
    assert len(schemas) == scans
    assert sum("text:" in schema for schema in schemas) == 1


@pytest.mark.parametrize(
    "name",
    ["hashtag_counts", "filter_kpi_cube", "retweet_spread", "store_quality_by_day"],
)
def test_unused_text_column_is_pruned(plan, name):
    assert not re.search(r"ReadSchema: .*\btext:", plan(name))


@pytest.mark.parametrize(
    "name", ["top_hashtags", "top_keywords", "top_locations", "top_retweeted"]
)
def test_top_n_avoids_global_sort(plan, name):
    assert "TakeOrderedAndProject" in plan(name)
    assert "rangepartitioning" not in plan(name)


@pytest.mark.parametrize(
    "name",
    [
        "daily_top_hashtags",
        "trending_hashtags",
        "daily_distinctive_keywords",
        "dashboard_sample",
        "overview_report",
    ],
)
def test_top_n_per_group_applies_limit_before_shuffle(plan, monkeypatch, name):
    # Materializing the sample would truncate its lineage and hide the plan under test.
    monkeypatch.setattr("fanpulse.operators.estimates.materialize", lambda df: df)
    assert re.search(r"WindowGroupLimit .*Partial", plan(name))
