import math
from collections import Counter

import pytest

from clickmill.jobs.ads import attribution, propensity
from clickmill.streaming.run import await_queries
from tests.support.duck import connect
from tests.support.tables import collect_dicts, ms, count_state_rows, values

BASE_EPOCH_SECONDS = ms() // 1000


@pytest.fixture
def match(spark, tables, work, run):
    """Return a helper that appends clicks and conversions as (tracking id, offset in seconds) and resumes the join."""

    def append_and_run(clicks=(), conversions=(), **options):
        conversion_rows = [
            {"conversion_id": tid * 100, "tid": tid, "ts": BASE_EPOCH_SECONDS + seconds}
            for tid, seconds in conversions
        ]
        sources = (
            tables.add("ad_conversions", conversion_rows),
            tables.add(
                "ad_clicks",
                [
                    {"tid": tid, "ts": BASE_EPOCH_SECONDS + seconds}
                    for tid, seconds in clicks
                ],
            ),
        )
        query = attribution.match_conversions(
            spark, *sources, work.path("matches"), run, **options
        )
        await_queries(query)
        return (
            values(attribution.MATCHES.at(work.path("matches")).read(spark), "label"),
            query,
        )

    return append_and_run


@pytest.mark.parametrize("hot_tids", [(), (1, 5)])
def test_join_buffers_both_sides_across_restart(match, hot_tids):
    assert (
        match([(1, 0), (2, 10), (3, 20), (4, 30)], [(5, 40)], hot_tids=hot_tids)[0]
        == []
    )
    labels, _ = match(
        [(5, 40), (5, 41)], [(1, 5), (3, 25), (2, 610), (4, 631)], hot_tids=hot_tids
    )
    assert labels == ["100 : 1", "200 : 2", "300 : 3", "500 : 5"]


def test_rejects_restart_with_different_hot_tids(match):
    match([(1, second) for second in range(40)], hot_tids=(1,))
    with pytest.raises(ValueError, match="was started with hot_tids"):
        match(conversions=[(1, 50)])
    assert len(match(hot_tids=(1,))[0]) == 40


def test_joins_rows_within_watermark_and_evicts_expired_state(match):
    match(
        [(1, second) for second in range(50)] + [(2, 9221), (9, 10_000)], [(8, 10_000)]
    )
    match()
    labels, query = match(conversions=[(1, 60), (2, 9821)])
    assert labels == ["200 : 2"]
    assert count_state_rows(query) < 10


def test_holdout_log_loss_is_no_worse_than_group_baseline(spark, large_sample, work):
    examples = (
        connect(large_sample.folder)
        .sql(
            """SELECT tid, ts, dense_rank() OVER (ORDER BY ts // 86400 DESC) <= 2, min(gid),
            EXISTS (FROM ad_conversions v WHERE v.tid = c.tid AND v.ts - c.ts BETWEEN 0 AND 600)
        FROM ad_clicks c WHERE tid IS NOT NULL AND ts >= 0 GROUP BY tid, ts ORDER BY tid, ts"""
        )
        .fetchall()
    )
    train_counts = Counter(
        (gid, converted)
        for _, _, is_holdout, gid, converted in examples
        if not is_holdout
    )
    holdout = [
        (tid, ts, gid, converted)
        for tid, ts, is_holdout, gid, converted in examples
        if is_holdout
    ]
    likelihoods = (
        (train_counts[gid, label] + 1)
        / (train_counts[gid, True] + train_counts[gid, False] + 2)
        for *_, gid, label in holdout
    )
    baseline_loss = -sum(map(math.log, likelihoods))

    scores = values(propensity.conversion_propensity(spark, large_sample.folder))
    loss = -sum(
        math.log(probability if converted else 1 - probability)
        for *_, converted, probability in scores
    )
    assert [score[:3] for score in scores] == [
        (tid, ts, converted) for tid, ts, _, converted in holdout
    ]
    assert loss <= baseline_loss

    sources = large_sample.source("ad_clicks"), large_sample.source("ad_conversions")
    (report,) = collect_dicts(propensity.learn_propensity(spark, *sources, work.root))
    count = len(holdout)
    assert report == pytest.approx(
        {
            "examples": count,
            "log_loss": loss / count,
            "baseline_log_loss": baseline_loss / count,
        }
    )
    assert (
        values(propensity.SCORES.at(work.path("scores")).read(spark).drop("baseline"))
        == scores
    )


def test_propensity_defaults_to_one_half_without_training_data(spark, tables):
    click = {"tid": 1, "ts": BASE_EPOCH_SECONDS}
    tables.add(
        "ad_clicks",
        [click, click | {"gid": 2}, click | {"tid": None}, click | {"ts": -1}],
    )
    tables.add("ad_conversions", [{"tid": 1, "ts": BASE_EPOCH_SECONDS + 600}])
    assert values(propensity.conversion_propensity(spark, tables.folder)) == [
        (1, BASE_EPOCH_SECONDS, True, 0.5)
    ]
