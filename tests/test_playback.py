"""Overlapping and skipped plays, and the way of log lines, against SQL and values worked by hand."""

import datetime
import json

import pytest

from playmart import schemas
from playmart.plans import checks, playback
from playmart.sources import staging_sql
from tests.oracle import assert_same, duck

DAY = 86_400_000
CASES = {
    "peak_concurrent_plays": (playback.run_peak_concurrent_plays, playback.PEAK_CONCURRENT_PLAYS_SQL),
    "song_skip_rates": (playback.run_song_skip_rates, playback.SONG_SKIP_RATES_SQL),
    "trace_log_files": (checks.run_trace_log_files, staging_sql.TRACE_LOG_FILES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, folder, name):
    run, sql = CASES[name]
    assert_same(run(spark, f"{data_root}/{folder}").collect(), duck(f"{data_root}/{folder}").execute(sql).fetchall())


def plays_of(spark, rows):
    """Plays of (ts, length, user, session, song), all made up."""
    names = schemas.STAGING_EVENTS.columns
    return spark.createDataFrame([tuple({"ts": ts, "length": length, "userId": user, "sessionId": session, "song": song, "page": "NextSong"}.get(c)
                                        for c in names) for ts, length, user, session, song in rows], schemas.STAGING_EVENTS_SCHEMA)


def test_peaks_at_midnight_and_on_days_without_events(spark):
    nan, inf = float("nan"), float("inf")
    found = playback.peak_concurrent_plays(plays_of(spark, [
        (DAY - 1000, 1.0, "a", 1, "ends at midnight"), (DAY - 500, 0.5004, "a", 2, "runs a millisecond longer"),
        (3 * DAY + 10, 2.0 * DAY / 1000, "b", 1, "two days"), (3 * DAY + 10, 2.0 * DAY / 1000, "b", 1, "two days"), (5 * DAY + 10, 1.0, None, 1, "next"),
        (9 * DAY, 0.0, "c", 1, "x"), (9 * DAY, -1.0, "c", 1, "x"), (9 * DAY, nan, "c", 1, "x"), (9 * DAY, inf, "c", 1, "x"), (9 * DAY, None, "c", 1, "x"),
    ])).collect()
    first = datetime.date(1970, 1, 1)
    assert sorted(((r.day - first).days, r.peak_plays, r.peak_ts) for r in found) == [
        (0, 2, DAY - 500), (1, 1, DAY), (3, 1, 3 * DAY + 10), (4, 1, 4 * DAY), (5, 1, 5 * DAY)]


def test_play_of_absurd_length_ends_with_the_calendar(spark):
    start = playback.LAST_MOMENT - 2 * DAY
    found = playback.peak_concurrent_plays(plays_of(spark, [(start, 1e300, "a", 1, "x")])).collect()
    assert len(found) == 3 and {r.peak_plays for r in found} == {1}


def test_skips_look_past_plays_of_the_same_moment(spark):
    hour = 3_600_000
    found = playback.song_skip_rates(plays_of(spark, [
        (0, 60.0, "a", 1, "s"), (0, 3.0, "a", 1, "t"), (5000, 100.0, "a", 1, "s"), (5000, 100.0, "a", 1, "s"), (2 * hour, 1.0, "a", 1, "s"),
        (1000, 9.0, "a", 2, "last"), (0, None, "b", 1, "s"), (4000, 4.0, "b", 1, None), (8000, 4.0, "b", 1, None), (0, 9.0, "", 1, "s"), (1, 9.0, "", 1, "s"),
    ])).collect()
    assert {r.song: (r.n_plays, r.n_skipped, r.skip_rate) for r in found} == {"s": (2, 1, 0.5), "t": (1, 0, 0.0), None: (1, 0, 0.0)}


def staged_line(**values):
    return json.dumps({"ts": 1, "sessionId": 1, **values})
