"""Friend-graph jobs against brute-force Python on the odd sample."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tabulon.operators import graph


def _members_and_edges(data_dir):
    t = pq.read_table(os.path.join(data_dir, "reviewers.parquet"), columns=["user_id", "friends"]).to_pylist()
    members = {r["user_id"] for r in t}
    out = defaultdict(set)
    for r in t:
        if r["friends"] is None:
            continue
        for piece in r["friends"].split(","):
            f = piece.strip(" \t\n\r\f\v")
            if f and f != "None" and f in members and f != r["user_id"]:
                out[r["user_id"]].add(f)
    return members, out


def test_two_hop_tasks_grow_with_the_paths(spark, monkeypatch):
    monkeypatch.setattr(graph, "TASK_PATHS", 100)
    for size, tasks in ((500, 11), (1000, 21)):
        ring = spark.range(size).selectExpr("id AS src", f"(id + 1) % {size} AS dst")
        counts = graph.two_hop_counts(ring)
        assert {tuple(r) for r in counts.collect()} == {(v, 1, 1) for v in range(size)}
        plan = counts._jdf.queryExecution().toString()
        assert set(re.findall(r"hashpartitioning\(u#\w+, _slice#\w+, (\d+)\)", plan)) == {str(tasks)}


def test_influence_moves_no_links_in_its_rounds(spark, monkeypatch):
    plans, checkpoint = [], DataFrame.checkpoint

    def noted(frame, *args, **options):
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return checkpoint(frame, *args, **options)

    links = spark.range(50).selectExpr("id", "array((id + 1) % 50, (id * 7 + 3) % 50) AS outs").selectExpr("id", "array_distinct(outs) AS outs").checkpoint()
    monkeypatch.setattr(DataFrame, "checkpoint", noted)
    monkeypatch.setattr(graph, "TASK_LINKS", 30)
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")
    try:
        assert abs(sum(r["rank"] for r in graph.page_rank(links).collect()) - 1) < 1e-9
    finally:
        spark.conf.set(broadcast, before)
    assert plans
    for plan in plans:
        assert "SortMergeJoin" in plan and "InMemoryTableScan" in plan
        assert not re.search(r"Exchange.*\n(.*(Filter|Project).*\n)*.*InMemoryTableScan \[id#\w+, outs#", plan), plan
