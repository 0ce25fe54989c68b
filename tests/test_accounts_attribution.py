"""Plays under their best song, fees, user versions, shared accounts and raw JSON keys, against SQL and values worked by hand."""

import datetime
import math

import pytest

from playmart import schemas
from playmart.plans import accounts, activity, attribution
from playmart.sources import json_profile
from tests.oracle import assert_same, duck

CASES = {
    "resolve_plays_to_songs": (attribution.run_resolve_plays_to_songs, attribution.RESOLVE_PLAYS_TO_SONGS_SQL),
    "artist_fee_shares": (attribution.run_artist_fee_shares, attribution.ARTIST_FEE_SHARES_SQL),
    "users_history": (accounts.run_users_history, accounts.USERS_HISTORY_SQL),
    "shared_accounts": (accounts.run_shared_accounts, accounts.SHARED_ACCOUNTS_SQL),
    "profile_raw_json": (json_profile.run_profile_raw_json, json_profile.PROFILE_RAW_JSON_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, folder, name):
    run, sql = CASES[name]
    assert_same(run(spark, f"{data_root}/{folder}").collect(), duck(f"{data_root}/{folder}").execute(sql).fetchall())


def staged(spark, spec, rows):
    """Staged rows from dictionaries, all made up; other columns are NULL."""
    return spark.createDataFrame([tuple(row.get(c) for c in spec.columns) for row in rows], spec.schema)


def log(spark, rows):
    return staged(spark, schemas.STAGING_EVENTS, [{"page": "NextSong", "userId": "u", "sessionId": 1, "ts": i, **row} for i, row in enumerate(rows)])


def catalog(spark, rows):
    names = ("title", "artist_name", "duration", "song_id", "artist_id")
    return staged(spark, schemas.STAGING_SONGS, [dict(zip(names, row)) for row in rows])


def test_best_song_of_a_play(spark):
    nan, inf = math.nan, math.inf
    songs = catalog(spark, [
        ("T", "A", 100.0, "s3", "a"), ("T", "A", 100.0, "s3", "a"), ("T", "A", 110.0, "s2", "b"), ("T", "A", 110.0, "s2", "a"), ("T", "A", None, "s1", "a"),
        ("t ", "a", 105.0, "s0", "a"), ("Café", "B", nan, "s5", "a"), ("Café", "B", inf, "s4", "a"), (None, "A", 1.0, "s6", "a")])
    wanted = [("T", "A", 99.0, "s3", "a", "exact"), ("T", "A", 105.0, "s2", "a", "exact"), ("T", "A", 104.9, "s3", "a", "exact"), ("T", "A", 500.0, "s2", "a", "exact"),
              ("T", "A", None, "s1", "a", "exact"), ("T", "A", nan, "s1", "a", "exact"), ("T", "A", inf, "s1", "a", "exact"), (" T", "A", 106.0, "s0", "a", "loose"),
              ("T", "a", 109.0, "s2", "a", "loose"), ("café", "b", 3.0, "s4", "a", "loose"), ("T", None, 1.0, None, None, "none"), (None, "A", 1.0, None, None, "none")]
    events = log(spark, [{"song": w[0], "artist": w[1], "length": w[2], "itemInSession": i} for i, w in enumerate(wanted)])
    found = attribution.resolve_plays_to_songs(events.unionByName(events), songs).collect()
    assert sorted(map(repr, [(r.song, r.artist, r.song_id, r.artist_id, r.match) for r in found])) == sorted(map(repr, [w[:2] + w[3:] for w in wanted]))


def test_a_fee_is_divided_over_the_plays_of_its_month(spark):
    january, february = datetime.datetime(2026, 1, 31, 23, 59, 59), datetime.datetime(2026, 2, 1)
    rows = [(january, "u", "paid", "a")] * 3 + [(january, "u", "paid", None), (january, "v", "paid", "a"), (january, "w", "free", "a"), (january, "", "paid", "a"),
                                                (january, None, "paid", "a"), (february, "u", "paid", "b")]
    found = attribution.artist_fee_shares(spark.createDataFrame(rows, "start_time timestamp_ntz, user_id string, level string, artist_id string")).collect()
    first, second = datetime.date(2026, 1, 1), datetime.date(2026, 2, 1)
    assert {tuple(r) for r in found} == {(first, "a", 4, 2, 1.75), (first, None, 1, 1, 0.25), (second, "b", 1, 1, 1.0)}


def test_versions_of_a_user(spark):
    hour = 3_600_000
    rows = [{"ts": 5, "level": "free", "firstName": None}, {"ts": 6, "level": "free", "firstName": "Z"}, {"ts": 6, "level": "paid", "firstName": "B"},
            {"ts": 6, "level": "paid", "firstName": "A"}, {"ts": 6, "level": "paid", "firstName": "A"}, {"ts": 3 * hour, "level": None, "firstName": None},
            {"ts": 9 * hour, "level": "paid", "firstName": "A", "gender": ""}, {"ts": 9 * hour + 1, "level": "free"}, {"ts": 1, "userId": None}, {"ts": 2, "userId": ""}]
    found = accounts.users_history(log(spark, rows)).collect()
    assert {tuple(r) for r in found} == {
        ("u", None, None, None, "free", 5, 6, 1), ("u", "A", None, None, "paid", 6, 9 * hour, 4), ("u", "A", None, "", "paid", 9 * hour, 9 * hour + 1, 1),
        ("u", "A", None, "", "free", 9 * hour + 1, None, 1), ("", None, None, None, None, 2, None, 1)}


def test_overlaps_between_sessions_only(spark):
    def play(user, session, ts, seconds, song="x"):
        return {"userId": user, "sessionId": session, "ts": ts, "length": seconds, "song": song}

    hour = 3_600_000
    found = accounts.shared_accounts(log(spark, [
        play("a", 1, 0, 3.0 * 3600), play("a", 2, 2 * hour, 1.0), play("a", 2, 2 * hour + 500, 1.0), play("a", 1, 9 * hour, 1.0), play("a", 3, 9 * hour + 1000, 1.0),
        play("b", 1, 0, 1.0), play("b", 1, 0, 1.0, "y"), play("b", 2, 1000, 1.0), play("c", 1, 7, 1.0), play("c", 1, 7, 1.0), play("c", 2, 7, 0.0001), play("c", 3, 7, 0.0),
        play("", 1, 0, 1.0), play("", 2, 0, 1.0), play(None, 1, 0, 1.0), play(None, 2, 0, 1.0)])).collect()
    assert {tuple(r) for r in found} == {("a", 5, 3, 2, 2 * hour), ("c", 2, 2, 2, 7)}


def test_keys_of_raw_records(spark):
    texts = ['{"a": 1, "a": "\\u00e9", "b": {"c": 1, "c": 2}}', '{"a": "x", "A": 1e999, "n": null}', ' {"t": true, "l": []} ', "{'a': 1}", '{"a": NaN}', '{"a": 1} {}', '{"a"', "", "[1]", None]
    records = spark.createDataFrame([("log", t) for t in texts] + [("songs", "{")], "dataset string, record string")
    found = json_profile.profile_raw_json(records, {"log": ["a", "z"], "songs": ["year"]}).collect()
    assert {tuple(r) for r in found} == {
        ("log", "a", "string", 2, 2, True), ("log", "a", "missing", 1, None, True), ("log", "z", "missing", 3, None, True),
        *[("log", key, kind, 1, None, False) for key, kind in {"b": "object", "A": "number", "n": "null", "t": "boolean", "l": "array"}.items()],
        *[("log", key, "missing", 2, None, False) for key in "bAntl"]}


def test_mapping_paths_name_keys():
    assert [json_profile.top_level_key(p) for p in ("$['a.b']", '$["c"][0]', "$.d.e")] == ["a.b", "c", "d"]
    with pytest.raises(ValueError):
        json_profile.top_level_key("a")


def plan(rows):
    return rows._jdf.queryExecution().optimizedPlan().toString()


def test_shared_accounts_reads_the_log_once(spark):
    minute = 60_000
    rows = [{"ts": 0, "length": 100.0}, {"ts": minute, "sessionId": 2, "length": 10.0}, {"ts": 2 * minute, "length": 10.0},
            {"ts": 5 * minute, "sessionId": 3, "length": 10.0}, {"userId": "v", "length": 10.0}]
    found = accounts.shared_accounts(log(spark, rows))
    assert "userAgent" not in plan(found)
    assert [tuple(r) for r in found.collect()] == [("u", 4, 2, 2, minute)]


def test_repeats_are_dropped_without_moving_whole_rows(spark):
    # These rows differ in columns that are not asked for, one of them only in which column is NULL.
    rows = [{"ts": 1, "song": "x"}, {"ts": 1, "song": "x"}, {"ts": 1, "artist": "x"}, {"ts": 1, "length": 0.0}, {"ts": 1, "length": -0.0}, {"ts": 1, "auth": "x"}]
    events = log(spark, rows)
    found = activity.dedupe_events(events, "ts", "userId")
    assert [tuple(r) for r in found.collect()] == [(1, "u")] * 4 and activity.dedupe_events(events).count() == 4
    grouped = [line for line in plan(found).splitlines() if "Aggregate" in line]
    assert grouped and not any("userAgent" in line for line in grouped)
