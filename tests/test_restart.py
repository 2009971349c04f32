"""Ranking and training that go on after their last finished step, and rankings of many graphs at once."""

import pytest
from pyspark.sql import functions as F

from rankfactor.ledger import StepLedger
from rankfactor.operators import ranking

LINKS = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 4), (5, 1), (1, 2), (2, 6)]


class Stopped(Exception):
    pass


class StoppingLedger(StepLedger):
    """Fails right after it noted a given step, as a lost driver would."""

    def __init__(self, *args, stop):
        super().__init__(*args)
        self.stop, self.steps = stop, []

    def finish(self, job, step, state, figures):
        super().finish(job, step, state, figures)
        self.steps.append(step)
        if step == self.stop:
            raise Stopped


def interrupted(spark, folder, run):
    """Result of ``run`` after a stop in its third step, and the steps that the second start took."""
    with pytest.raises(Stopped):
        run(StoppingLedger(spark, folder, stop=3))
    again = StoppingLedger(spark, folder, stop=None)
    return run(again), again.steps


def test_ranking_goes_on_after_a_stop(spark, scratch):
    edges = spark.createDataFrame(LINKS, "src long, dst long")
    got, steps = interrupted(spark, f"{scratch}/steps", lambda ledger: ranking.pagerank(edges, max_iter=6, tol=0.0, ledger=ledger))
    whole = ranking.pagerank(edges, max_iter=6, tol=0.0)
    assert steps == [4, 5, 6]
    assert [x for step in got.run.trace for x in step] == pytest.approx([x for step in whole.run.trace for x in step])
    assert {r.id: r["rank"] for r in got.ranks.collect()} == pytest.approx({r.id: r["rank"] for r in whole.ranks.collect()}, abs=1e-15)
    with pytest.raises(ValueError, match="another job"):
        ranking.pagerank(edges, reset_prob=0.5, ledger=StepLedger(spark, f"{scratch}/steps"))


def test_groups_rank_on_their_own(spark, scratch):
    graphs = {7: LINKS, 8: [(1, 2), (2, 1), (2, None)], 20: [(9, 9)]}
    rows = [(g, a, b) for g, edges in graphs.items() for a, b in edges]
    edges = spark.createDataFrame(rows, "group long, src long, dst long")
    got, steps = interrupted(spark, f"{scratch}/steps", lambda ledger: ranking.pagerank_by_group(edges, max_iter=5, ledger=ledger))
    found = {(r.group, r.id): r["rank"] for r in got.collect()}
    want = {}
    for g in graphs:
        alone = ranking.pagerank(edges.filter(F.col("group") == g), max_iter=5).ranks.collect()
        want |= {(g, r.id): r["rank"] for r in alone}
    assert steps[0] == 4 and found == pytest.approx(want, abs=1e-12)
    assert ranking.pagerank_by_group(edges.limit(0)).count() == 0
