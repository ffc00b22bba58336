"""Physical plans: no Python evaluation anywhere, the clean-row rule reaches the Parquet scan,
and only the needed columns are read."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from rows import feed, feed_row
from storepulse.operators import backfill, facts
from storepulse.operators import star as star_ops
from storepulse.plans import exploration, kpis, star

QUERIES = {
    "weekly_revenue_index": kpis.weekly_revenue_index,
    "promo_lift": kpis.promo_lift,
    "store_tier_quantile": kpis.store_tier_quantile,
    "forecast_accuracy_by_promo": kpis.forecast_accuracy_by_promo,
    "promo_lift_by_region": kpis.promo_lift_by_region,
    "forecast_run_accuracy_by_week": kpis.forecast_run_accuracy_by_week,
    "promo_lift_box_stats": exploration.promo_lift_box_stats,
    "index_heatmap": exploration.index_heatmap,
    "kpi_scorecard": star.kpi_scorecard,
    "store_month_detail": star.store_month_detail,
    "yoy_growth_ytd": star.yoy_growth_ytd,
}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_stays_in_the_jvm(spark, data_root, name):
    text = plan_text(QUERIES[name](spark, os.path.join(data_root, "sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                        "MapInPandas"):
        assert python_node not in text


def test_clean_rule_is_pushed_to_the_scan(spark, data_root):
    text = plan_text(kpis.weekly_revenue_index(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(open), IsNotNull(sales), IsNotNull(customers)" in text
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read and all("remark" not in line and "source_file" not in line for line in read)


def test_run_accuracy_reads_only_known_rows_and_needed_columns(spark, data_root):
    text = plan_text(kpis.forecast_run_accuracy_by_week(spark, os.path.join(data_root, "sf0.001")))
    assert "IsNotNull(forecast_sales), IsNotNull(actual_sales)" in text
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read and all("model" not in line and "promo" not in line for line in read)


def test_region_lift_reads_only_store_and_region_from_the_master(spark, data_root):
    text = plan_text(kpis.promo_lift_by_region(spark, os.path.join(data_root, "sf0.001")))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    master = [line for line in read if "region" in line]
    assert master == ["ReadSchema: struct<store:bigint,region:string>"]


def before_the_shuffle(df) -> str:
    """The steps of the plan's tree that run before any row is sent to another task."""
    return plan_text(df).split("\n\n")[0].rsplit("Exchange", 1)[1]


def test_latest_records_sort_no_whole_input_splits(spark):
    assert "Sort" not in before_the_shuffle(facts.latest_records(feed(spark, [feed_row()])))


def test_slice_labels_do_not_sort_every_row(spark):
    fact = spark.createDataFrame([(2023, "a"), (2023, None)], "year int, store_type string")
    assert "Sort" not in before_the_shuffle(star_ops.slice_label(fact))


def test_backfill_does_not_sum_or_sort_every_feed_day(spark):
    days = backfill.legacy_days(feed(spark, [feed_row()]), feed(spark, [feed_row()]))
    assert "Aggregate" not in before_the_shuffle(days)
    assert "SortMergeJoin" not in plan_text(days)
