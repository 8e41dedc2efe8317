"""Plan shape: what must hold for the jobs to stay cheap on large inputs.

These tests read physical plans, not results: filters and projections reach
the Parquet scan, the log line is parsed by one regular-expression pass, top-k
reports limit each group before the shuffle, and no plan pairs rows without a
key.
"""

from __future__ import annotations

import re

import pytest

from tributary.plans import access_log, corpus, graph, itemsets, orders


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


def scan_reading(plan: str, column: str) -> str:
    found = [s for s in scans(plan) if re.search(rf"\b{column}\b", s)]
    assert found, f"no scan reads {column}"
    return found[0]


def read_schema(scan: str) -> set[str]:
    fields = re.search(r"ReadSchema: struct<(.*)>", scan).group(1)
    return {f.split(":")[0] for f in fields.split(",")}


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.001"


def test_order_price_pushes_status_and_prunes_columns(spark, base):
    plan = plan_of(orders.order_price(spark, base))
    order_scan = scan_reading(plan, "o_orderstatus")
    assert "EqualTo(o_orderstatus,F)" in order_scan
    assert read_schema(order_scan) == {"o_orderkey", "o_orderstatus"}
    assert read_schema(scan_reading(plan, "l_shipdate")) == {"l_orderkey", "l_extendedprice", "l_shipdate"}


def test_url_count_reads_only_the_line(spark, base):
    plan = plan_of(access_log.url_count(spark, base))
    assert read_schema(scan_reading(plan, "line")) == {"line"}


@pytest.mark.parametrize(
    "query",
    [access_log.url_hits_by_day, access_log.daily_hits_gapfill, access_log.late_arrivals,
     access_log.access_log_ingest, access_log.host_request_counts],
)
def test_log_line_is_parsed_once(spark, base, query):
    plan = plan_of(query(spark, base))
    assert plan.count("regexp_replace") == 1
    assert read_schema(scan_reading(plan, "line")) <= {"line_id", "line", "server", "ingest_ts"}


@pytest.mark.parametrize(
    "query", [access_log.top_urls_per_day, orders.top_lines_per_order, corpus.top_words_per_source,
              ],
)
def test_top_k_limits_each_group_before_the_shuffle(spark, base, query):
    plan = plan_of(query(spark, base))
    assert plan.count("WindowGroupLimit") == 2


@pytest.mark.parametrize(
    "query",
    [orders.order_price, orders.shipping_priority, orders.returned_items, orders.status_mode_grid,
     orders.order_line_cogroup, access_log.daily_hits_gapfill, graph.triangles,
     graph.vertex_triangle_counts, itemsets.item_pair_counts, corpus.word_count],
)
def test_no_join_without_a_key(spark, base, query):
    plan = plan_of(query(spark, base))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "PythonUDTF")


@pytest.mark.parametrize(
    "query",
    [itemsets.frequent_itemsets, itemsets.association_rules, itemsets.candidate_frequencies, graph.triangles,
     graph.vertex_triangle_counts, orders.order_price, orders.shipping_priority, orders.returned_items,
     access_log.url_count, corpus.word_count],
)
def test_query_plans_run_no_python(spark, base, query):
    plan = plan_of(query(spark, base))
    assert not [node for node in PYTHON_NODES if node in plan]
