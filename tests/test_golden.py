"""The star schema and the three answers over the hand-made fixture."""

import datetime as dt
from decimal import Decimal

import pytest

from playmart.operators import star
from playmart.plans import analyses
from tests.fixtures import catalog_df, events_df


@pytest.fixture(scope="module")
def built(spark):
    events, catalog = events_df(spark), catalog_df(spark)
    fact = star.fact_songplays(events, catalog)
    return events, catalog, fact, star.dim_time(fact)


def test_fact_pairs_plays_with_every_match(built):
    _, _, fact, _ = built
    rows = fact.orderBy("songplay_id").collect()
    assert [r.songplay_id for r in rows] == list(range(6))
    assert sorted((r.user_id, r.song_id) for r in rows) == sorted(
        [("1", "S1"), ("1", "S1"), ("", "S2"), ("1", "S2"), ("2", "S3"), ("2", "S4")])
    first = rows[0]
    assert first.start_time == dt.datetime(2018, 12, 30, 23, 0, 0)


def test_fact_ids_follow_column_order(built):
    _, _, fact, _ = built
    rows = fact.orderBy("songplay_id").collect()
    keys = [(r.start_time, r.user_id, r.level, r.song_id) for r in rows]
    assert keys == sorted(keys)


def test_users_keep_every_distinct_row(spark, built):
    events = built[0]
    got = sorted((r.user_id, r.level) for r in star.dim_users(events).collect())
    assert got == sorted([("1", "free"), ("1", "paid"), ("2", "free"), ("3", "free"), ("", "free")])


def test_songs_round_after_distinct(built):
    catalog = built[1]
    durations = sorted(r.duration for r in star.dim_songs(catalog).collect())
    assert durations == sorted(Decimal(x) for x in (219, 100, 181, 181, 60, 60))


def test_artists_round_half_away_from_zero(built):
    catalog = built[1]
    got = sorted(((r.artist_id, r.latitude, r.longitude) for r in star.dim_artists(catalog).collect()),
                 key=str)
    assert len(got) == 5
    assert ("A1", Decimal(60), Decimal(11)) in got
    assert ("A1", None, None) in got
    assert ("A2", Decimal(-13), Decimal(-77)) in got
    assert got.count(("A3", Decimal(1), Decimal(2))) == 2


def test_time_parts(built):
    time = built[3]
    rows = sorted(time.collect(), key=lambda r: r.start_time)
    assert len(rows) == 4
    assert [(r.day, r.week, r.weekday, r.year) for r in rows[:3]] == [(30, 52, 0, 2018)] * 3
    assert (rows[3].day, rows[3].week, rows[3].weekday, rows[3].year) == (31, 1, 1, 2018)


def test_three_answers(built):
    _, _, fact, time = built
    peak = analyses.peak_listening_hour(fact, time).collect()
    assert [(r.hour, r["count"]) for r in peak] == [(0, 3)]
    gap = analyses.avg_time_between_plays(fact).first()[0]
    assert gap == pytest.approx((10 + 3600 + 0) / 3)
    pct = analyses.new_song_percentage(fact).first()[0]
    assert pct == pytest.approx((2 / 3 + 2 / 2 + 1 / 1) / 3 * 100)


def test_report_always_has_four_rows(spark):
    empty_events = events_df(spark, rows=[])
    rows = star.songplay_rows(empty_events, catalog_df(spark))
    report = analyses.analysis_report(rows, star.dim_time(rows)).collect()
    assert [r.metric for r in report] == ["peak_listening_hour", "peak_listening_count",
                                          "avg_time_between_plays", "new_song_percentage"]
    assert all(r.value is None for r in report)


def test_same_answers_in_another_time_zone(spark, built):
    _, _, fact, time = built
    before = analyses.analysis_report(fact, time).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        events, catalog = events_df(spark), catalog_df(spark)
        rows = star.songplay_rows(events, catalog)
        after = analyses.analysis_report(rows, star.dim_time(rows)).collect()
        times = sorted(r.start_time for r in star.dim_time(rows).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert times[0] == dt.datetime(2018, 12, 30, 23, 0, 0)
