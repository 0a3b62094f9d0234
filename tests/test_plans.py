"""Plan shape: no row-at-a-time Python, no cartesian or nested-loop joins, filters reach the scan."""

import pytest

from matchtally.operators import consensus, ingest, stats
from matchtally.plans import analytics, corrections
from matchtally.sources.tables import read_origin, read_payloads, read_processed
from matchtally.streaming.jobs import late_status

DAY = "2026-03-14"

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# The jobs that store their result return the stored rows, so their computations are looked at here.
@pytest.mark.parametrize("facts", [consensus.match_results, consensus.user_results, consensus.ban_results], ids=lambda f: f.__name__)
def test_settlement_plans(spark, sf001, facts):
    text = plan_text(facts(consensus.consensus_window(read_origin(spark, sf001))))
    assert not [word for word in FORBIDDEN if word in text]


@pytest.mark.parametrize("counters", [stats.character_stats, stats.move_stats, stats.pair_stats], ids=lambda f: f.__name__)
def test_daily_statistics_plans(spark, sf001, counters):
    text = plan_text(counters(read_processed(spark, sf001), DAY))
    assert not [word for word in FORBIDDEN if word in text]


def test_day_filter_and_columns_reach_the_scan(spark, sf001):
    text = plan_text(stats.character_stats(read_processed(spark, sf001), DAY))
    assert "PushedFilters: [IsNotNull(time), IsNotNull(measure_name), GreaterThanOrEqual(time" in text
    assert "ReadSchema: struct<namespace:string,match_id:string,time:timestamp,measure_name:string,pick_order" in text


@pytest.mark.parametrize("kept", [ingest.valid_rows, ingest.quarantine, late_status], ids=lambda f: f.__name__)
def test_filters_on_checks_do_not_parse_bodies_again(spark, sf001, kept):
    def parses(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")

    checked = ingest.validate(read_payloads(spark, sf001))
    assert 0 < parses(kept(checked)) <= parses(checked)


def test_a_body_is_parsed_once_in_a_list_and_once_in_an_object(spark, sf001):
    plan = ingest.decode(read_payloads(spark, sf001)).select("_v")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 2


def test_pairs_are_counted_straight_from_the_join(spark, sf001):
    plan = stats.pair_counters(stats.daily_rows(read_processed(spark, sf001)))._jdf.queryExecution().optimizedPlan().toString()
    above_join = plan[:plan.index("Join Inner")]
    assert above_join.count("Aggregate [") == 1


@pytest.mark.parametrize("counters", [stats.character_counters, stats.move_counters, stats.pair_counters], ids=lambda f: f.__name__)
def test_a_match_group_holds_one_number_for_all_flags(spark, sf001, counters):
    plan = counters(stats.daily_rows(read_processed(spark, sf001)))._jdf.queryExecution().optimizedPlan().toString()
    assert "bit_or(" in plan and "bool_or(first" not in plan and "max(first" not in plan


def test_changed_facts_are_grouped_within_the_partitions_of_their_match(spark, sf001):
    facts = read_processed(spark, sf001)
    text = plan_text(corrections.changed_rows(facts, facts))
    assert text.count("Exchange hashpartitioning(namespace") == 1 and "REPARTITION_BY_NUM" in text


def test_law_audit_groups_the_rows_once_and_joins_only_the_mirrors(spark, sf001):
    plan = analytics.run_aggregate_law_violations(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1
