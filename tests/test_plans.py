"""Test physical plan properties that affect performance at scale but are not visible in small query results."""

import re
from unittest import mock

import pytest

from milepost.operators.rows import skew_safe_join
from milepost.plans.catalog import named_queries
from milepost.session import get_shared_dir
from tests.support.plans import get_physical_plan

QUERIES = named_queries()
REPORTS = [
    name
    for name, query in QUERIES.items()
    if re.search("monitoring|traffic|weather|geography", query.__module__)
]


@pytest.fixture
def plan(spark, sample_dir, monkeypatch):
    """Yield a function that returns a query's physical plans, including pre-checkpoint plans.

    Automatic broadcast joins are disabled to simulate large tables.
    """
    df_class = type(spark.range(0))
    checkpoint_plans = []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpoint_plans.append(get_physical_plan(df))
        or original_checkpoint(df),
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.debug.maxToStringFields": "1000",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield lambda name: get_physical_plan(
        QUERIES[name](spark, str(sample_dir))
    ) + "".join(checkpoint_plans)
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cartesian_and_broadcast_joins(plan, name):
    assert not re.search("Cartesian|Broadcast", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "incident_rows",
        "alert_verdicts",
        "incident_snapshot_manifest",
        "unclustered_incidents",
    ],
)
def test_response_body_is_parsed_once_without_python_udfs(plan, name):
    plan_text = plan(name)
    assert plan_text.count("from_json(StructField(_pair") == 1 and not re.search(
        "Python|InArrow", plan_text
    )


@pytest.mark.parametrize(
    "name", ["unclustered_incidents", "worst_roads_daily", "weather_hourly_grid"]
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search("WindowGroupLimit .*Partial", plan(name))


def test_incident_lifetimes_scans_history_once(plan):
    assert plan("incident_lifetimes").count("FileScan") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("delay_quantiles_approx")
    assert "PushedFilters: [IsNotNull(delay)]" in plan_text
    assert (
        "ReadSchema: struct<date:timestamp,category:string,delay:bigint>" in plan_text
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_safe_join_splits_skewed_partition_with_aggregated_lookup(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "10k")
    skewed_df = session.range(0, 60_000, numPartitions=6).selectExpr(
        "id", "if(id % 10 = 0, id, 0) AS key"
    )
    lookup_df = skewed_df.groupBy("key").count()
    baseline_df = skewed_df.join(lookup_df, "key", how)
    skew_safe_df = skew_safe_join(skewed_df, lookup_df, "key", how)
    assert sorted(skew_safe_df.collect()) == sorted(baseline_df.collect())
    assert "skew=true" in get_physical_plan(
        skew_safe_df
    ) and "skew=true" not in get_physical_plan(baseline_df)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
    cluster_session.conf.get.return_value = "hdfs://names/shared/"
    assert get_shared_dir(cluster_session) == "hdfs://names/shared"
