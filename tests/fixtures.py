"""The small hand-made catalog and log used across tests, with answers worked by hand.

All names, places and listening rows are made up for the tests.
"""

from playmart import schemas

# Catalog rows: song_id, title, artist_id, artist_name, artist_location,
# latitude, longitude, duration, year (num_songs is 1).
CATALOG = [
    ("S1", "Alpha", "A1", "Ann", "Oslo", 59.5, 10.75, 218.5, 2001),
    ("S2", "Beta", "A1", "Ann", None, None, None, 100.25, 0),
    ("S3", "Alpha", "A2", "Bo", "Lima", -12.5, -77.25, 180.75, 1999),
    ("S4", "Alpha", "A2", "Bo", "Lima", -12.5, -77.25, 181.0, 2005),
    ("S5", "Gamma", "A3", "Cy", "", 1.25, 2.0, 60.25, 2010),
    ("S5", "Gamma", "A3", "Cy", "", 1.25, 2.0, 60.25, 2010),
    ("S5", "Gamma", "A3", "Cy", "", 1.375, 2.0, 60.375, 2010),
]

# Log rows: ts, userId, level, page, song, artist (sessionId 1, others NULL).
EVENTS = [
    (1546210800999, "1", "free", "NextSong", "Alpha", "Ann"),
    (1546210810000, "1", "free", "NextSong", "Alpha", "Ann"),
    (1546212600000, "", "free", "NextSong", "Beta", "Ann"),
    (1546214410500, "1", "paid", "NextSong", "Beta", "Ann"),
    (1546214410900, "2", "free", "NextSong", "Alpha", "Bo"),
    (1546232400000, "3", "free", "NextSong", "alpha", "Ann"),
    (1546236000000, "4", "free", "Home", "Alpha", "Ann"),
    (1546239600000, None, "free", "NextSong", None, None),
]


def catalog_df(spark):
    rows = [(1, a_id, lat, lon, loc, name, s_id, title, dur, year)
            for s_id, title, a_id, name, loc, lat, lon, dur, year in CATALOG]
    return spark.createDataFrame(rows, schemas.STAGING_SONGS_SCHEMA)


def events_df(spark, rows=None):
    out = []
    for ts, user, level, page, song, artist in (EVENTS if rows is None else rows):
        out.append((artist, None, None, None, None, None, None, level, None, None, page, None,
                    1, song, None, ts, None, user))
    return spark.createDataFrame(out, schemas.STAGING_EVENTS_SCHEMA)
