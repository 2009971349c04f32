"""Scores kept in packed blocks."""

import random

import pytest
from pyspark.sql import functions as F

from rankfactor.operators import packed, ranking
from rankfactor.operators.graph import folded_transitions


def test_blocks_give_the_scores_of_single_rows(spark):
    draw = random.Random(5)
    links = [(draw.randrange(60), int(60 * draw.random() ** 3)) for _ in range(300)] + [(100, 7), (7, 7), (8, 200)]
    weights = folded_transitions(spark.createDataFrame(links, "src long, dst long"))
    start = spark.createDataFrame([(i, float(i % 3), i % 5 == 0) for i in {x for link in links for x in link}], "id long, x double, seed boolean")
    for begin in (start, start.drop("seed")):
        packed_run = ranking.propagate(weights, begin, max_iter=4, tol=0.0, partitions=3)
        plain_run = ranking.propagate(weights, begin, max_iter=4, tol=0.0, partitions=3, message=lambda x, w: x * w)
        assert dict(packed_run.scores.collect()) == pytest.approx(dict(plain_run.scores.collect()), abs=1e-13)
        assert [x for step in packed_run.trace for x in step] == pytest.approx([x for step in plain_run.trace for x in step])


def test_a_step_moves_neither_links_nor_scores(spark):
    links = spark.createDataFrame([(i, (7 * i + j) % 50) for i in range(50) for j in range(4)], "src long, dst long")
    start = spark.range(50).select("id", F.lit(1.0).alias("x"), F.lit(True).alias("seed"))
    assert packed.block_count(start, 50, partitions=3, block_vertices=5) == 12
    graph = packed.pack_graph(folded_transitions(links), start, 12)
    scores = packed.packed_scores(graph)
    step = packed.damped_step(graph, scores.df, 0.15, 0.15)
    plan = step._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert step.agg(F.sum("total")).first()[0] == pytest.approx(50)
    scores.drop()
    graph.drop()


def test_one_job_takes_several_steps_and_stops_where_single_steps_do(spark):
    links = spark.createDataFrame([(i, (7 * i + i * i * j) % 40) for i in range(30) for j in range(3)], "src long, dst long")
    start = spark.range(45).select("id", F.lit(1.0).alias("x"), (F.col("id") % 4 > 0).alias("seed"))
    graph = packed.pack_graph(folded_transitions(links), start, 3)
    began = state = packed.packed_scores(graph)
    shares = start.filter("seed").count()
    total, single = 45.0, []
    for _ in range(4):
        state = packed.store(packed.damped_step(graph, state.df, 0.15, 0.15 * total / shares), "scores", bucket_by="block", buckets=3)
        single += packed.steps_taken(state.df)
        total = single[-1][1]
    tol = (single[2][0] + single[3][0]) / 2  # only the fourth step changes less
    assert min(change for change, _ in single[:3]) > tol
    together = packed.damped_step(graph, began.df, 0.15, 0.15 * 45 / shares, tol, 6)
    assert [x for step in packed.steps_taken(together) for x in step] == pytest.approx([x for step in single for x in step], rel=1e-12)
    scores, want = (dict(packed.unpacked(graph, s).collect()) for s in (together, state.df))
    assert scores == pytest.approx(want, abs=1e-14)
    graph.drop()


def test_steps_that_only_scale_the_scores_need_no_more_jobs(spark, monkeypatch):
    # Every page links to three others and to one of the pages without links, so all scores soon shrink alike.
    links = [(i, (5 * i + j * j + 1) % 30) for i in range(30) for j in range(3)] + [(i, 100 + i % 6) for i in range(30)]
    weights = folded_transitions(spark.createDataFrame(links, "src long, dst long"))
    start = spark.createDataFrame([(i, 1.0) for i in {x for link in links for x in link}], "id long, x double")
    jobs = []
    taken = ranking.damped_step
    monkeypatch.setattr(ranking, "damped_step", lambda *a: jobs.append(a[-1]) or taken(*a))
    few = ranking.propagate(weights, start, max_iter=90, tol=1e-6, partitions=3)
    assert sum(jobs) < few.steps < 90
    monkeypatch.setattr(ranking, "only_scaled", lambda *a: False)
    all_steps = ranking.propagate(weights, start, max_iter=90, tol=1e-6, partitions=3)
    assert few.steps == all_steps.steps
    assert dict(few.scores.collect()) == pytest.approx(dict(all_steps.scores.collect()), rel=1e-10, abs=0)
    assert [x for step in few.trace for x in step] == pytest.approx([x for step in all_steps.trace for x in step], rel=1e-10, abs=0)
