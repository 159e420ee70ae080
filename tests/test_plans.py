"""Physical-plan checks: one exchange per ranking round, no plan growth across
rounds, bounded top-k, no Python UDFs, and scans that read only needed columns."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from linkrank.operators import graph as G
from linkrank.operators.ordering import rank_order, top_k, with_ties
from linkrank.operators.pagerank import RankGraph, pagerank
from linkrank.plans import crawl as C
from linkrank.plans import events as EV
from linkrank.plans import saved as SV
from linkrank.session import TableStash


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def round_plans(monkeypatch):
    """Physical plans of every round written by the ranking loop, by table name."""
    plans = {}
    original = TableStash.save

    def save(self, df, name, by, **options):
        if name.startswith("state") and name != "state0":
            plans[name] = _plan(df)
        return original(self, df, name, by, **options)

    monkeypatch.setattr(TableStash, "save", save)
    return plans


@pytest.fixture()
def no_auto_broadcast(spark):
    """Plan as for large tables, where no side is small enough to broadcast."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_one_exchange_per_round_and_no_growth(spark, sf_small, round_plans, no_auto_broadcast):
    graph = C.crawl_graph(spark, sf_small).rank_graph()
    pagerank(graph, rounds=4)
    assert sorted(round_plans) == ["state1", "state2", "state3", "state4"]
    for plan in round_plans.values():
        assert plan.count("Exchange") == 1
        assert "Bucketed: true" in plan
    sizes = [len(round_plans[f"state{k}"]) for k in range(1, 5)]
    assert max(sizes) - min(sizes) < 200


def test_rounds_carry_numbers_and_are_saved_without_a_shuffle(spark, sf_small, round_plans, no_auto_broadcast):
    graph = C.crawl_graph(spark, sf_small)
    saved = []
    pages = graph.pages.select("page", "out_degree", "neighbors")
    pagerank(RankGraph(pages, graph.rank_graph().edges), rounds=2, on_round=lambda k, state, residual: saved.append(state))
    assert all("page#" not in plan for plan in round_plans.values())
    assert [_plan(state).count("Exchange") for state in saved] == [0, 0, 0]
    assert {"page", "rank", "prev_rank", "out_degree", "neighbors"} <= set(saved[2].columns)


def test_grouped_rounds_also_shuffle_once(spark, sf_small, round_plans, no_auto_broadcast):
    SV.resume_stopped_run(spark, sf_small).count()
    assert round_plans and all(p.count("Exchange") == 1 for p in round_plans.values())


def test_each_resumed_round_is_written_from_its_own_rows(spark, sf_small, scratch, monkeypatch):
    plans, original = [], SV.write_rank_state
    monkeypatch.setattr(SV, "write_rank_state", lambda part, *rest: (plans.append(_plan(part)), original(part, *rest)))
    SV.write_resumed_rounds(SV.saved_lines(spark, sf_small), scratch)
    assert plans and all("Join" not in plan and "PartitionFilters: [isnotnull(run" in plan for plan in plans)


def test_top_k_is_take_ordered(spark, sf_small):
    ranks = C.rank_crawl(spark, sf_small)
    assert "TakeOrderedAndProject" in _plan(top_k(with_ties(ranks), rank_order(), 10))


def test_no_python_udfs(spark, sf_small):
    frames = [
        C.parse_crawl_lines(spark, sf_small),
        C.quarantine_crawl_lines(spark, sf_small),
        C.in_degrees(spark, sf_small),
        C.two_hop_from_hubs(spark, sf_small),
        C.top_ranked_per_file(spark, sf_small),
        EV.apply_link_events(spark, sf_small),
        EV.hot_targets_by_day(spark, sf_small),
        SV.validate_saved_rounds(spark, sf_small),
    ]
    for df in frames:
        plan = _plan(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "MapInPandas" not in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", _plan(EV.daily_link_churn(spark, sf_small)))
    assert schemas and all("crawler" not in s and "arrival_time" not in s for s in schemas)
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", _plan(G.crawl_summary(C.crawl_lines(spark, sf_small))))
    assert schemas == ["struct<line:string>"]


def test_kept_lines_are_read_from_one_written_table(spark, sf_small):
    lines = C.crawl_lines(spark, sf_small)
    graph = G.build_graph(lines, materialize=True)
    plan = _plan(G.in_degrees(graph))
    assert "crawl_lines.parquet" not in plan and "Bucketed: true" in plan


def test_broadcast_only_below_the_row_limit(spark):
    from linkrank.operators.joins import bounded_broadcast

    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(5).withColumnRenamed("id", "k")
    with_hint = _plan(big.join(bounded_broadcast(small, max_rows=10), "k"))
    without = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        refused = _plan(big.join(bounded_broadcast(big.select("k"), max_rows=10), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", without)
    assert "BroadcastHashJoin" in with_hint
    assert "BroadcastHashJoin" not in refused


def test_stash_discards_only_its_own_tables(spark):
    import os

    stash = TableStash(spark)
    kept = stash.save(spark.range(10).withColumnRenamed("id", "k"), "kept", ["k"])
    gone = stash.save(spark.range(10).withColumnRenamed("id", "k"), "gone", ["k"])
    assert gone.count() == 10
    stash.discard("gone")
    stash.discard("never-written")
    root = stash.root.removeprefix("file:")
    assert sorted(os.listdir(root)) == ["kept"]
    assert kept.count() == 10


def test_rank_tables_have_no_more_buckets_than_cores_for_few_pages(spark):
    """More buckets mean more tasks, and each task sends a sum of its own for every page."""
    cores, before = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    ring = spark.range(500).select(F.format_string("page%d", "id").alias("page"), F.lit(1).alias("out_degree"))
    edges = spark.range(500).select(
        F.format_string("page%d", "id").alias("src"), F.format_string("page%d", (F.col("id") + 1) % 500).alias("dst"), F.lit(1).alias("links")
    )
    known = {t.name for t in spark.catalog.listTables()}
    spark.conf.set("spark.sql.shuffle.partitions", 4 * cores)
    try:
        ranks = pagerank(RankGraph(ring, edges), rounds=2).ranks.collect()
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(4 * cores)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(ranks) == 500 and all(abs(r["rank"] - 1.0) < 1e-12 for r in ranks)
    state = next(t.name for t in spark.catalog.listTables() if t.name not in known and t.name.endswith("state2"))
    rows = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {state}").collect()}
    assert int(rows["Num Buckets"]) == cores
    # every task writes the bucket that it summed up, so the sums were shuffled into as many parts
    assert len(spark.table(state).inputFiles()) <= cores
