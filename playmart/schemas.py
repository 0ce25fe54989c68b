"""Table specifications of the warehouse.

Each table has a Spark schema, the columns it declares NOT NULL, the widest
text each text column may hold in UTF-8 bytes, its primary key, and the
distribution and sort keys that decide its stored layout.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Default width of a text column in UTF-8 bytes, and the wide variant used
# for titles, artist names and artist locations in the catalog.
TEXT_WIDTH = 256
WIDE_TEXT_WIDTH = 500


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    required: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    primary_key: str | None = None
    dist_key: str | None = None
    sort_key: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def ddl(self) -> str:
        """Column list in Spark SQL DDL form."""
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)


_TYPES = {
    "STRING": T.StringType(), "INT": T.IntegerType(), "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(), "FLOAT": T.FloatType(), "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "DECIMAL(18,0)": T.DecimalType(18, 0),
}


def _schema(spec: str) -> T.StructType:
    """A schema from "name TYPE, name TYPE, ..." using the few types the warehouse declares."""
    fields = []
    for part in spec.split(", "):
        name, type_name = part.split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


def _text_widths(schema: T.StructType, wide: tuple[str, ...] = ()) -> dict[str, int]:
    return {f.name: (WIDE_TEXT_WIDTH if f.name in wide else TEXT_WIDTH)
            for f in schema.fields if isinstance(f.dataType, T.StringType)}


STAGING_EVENTS_SCHEMA = _schema(
    "artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession INT, "
    "lastName STRING, length DOUBLE, level STRING, location STRING, method STRING, "
    "page STRING, registration DOUBLE, sessionId INT, song STRING, status INT, ts BIGINT, "
    "userAgent STRING, userId STRING")

STAGING_SONGS_SCHEMA = _schema(
    "num_songs INT, artist_id STRING, artist_latitude FLOAT, artist_longitude FLOAT, "
    "artist_location STRING, artist_name STRING, song_id STRING, title STRING, "
    "duration FLOAT, year INT")

SONGPLAYS_SCHEMA = _schema(
    "songplay_id BIGINT, start_time TIMESTAMP_NTZ, user_id STRING, level STRING, "
    "song_id STRING, artist_id STRING, session_id INT, location STRING, user_agent STRING")

USERS_SCHEMA = _schema(
    "user_id STRING, first_name STRING, last_name STRING, gender STRING, level STRING")

SONGS_SCHEMA = _schema(
    "song_id STRING, title STRING, artist_id STRING, year INT, duration DECIMAL(18,0)")

ARTISTS_SCHEMA = _schema(
    "artist_id STRING, name STRING, location STRING, latitude DECIMAL(18,0), "
    "longitude DECIMAL(18,0)")

TIME_SCHEMA = _schema(
    "start_time TIMESTAMP_NTZ, hour INT, day INT, week INT, month INT, year INT, weekday INT")

STAGING_EVENTS = TableSpec(
    "staging_events", STAGING_EVENTS_SCHEMA, required=("sessionId", "ts"),
    widths=_text_widths(STAGING_EVENTS_SCHEMA), dist_key="sessionId", sort_key="sessionId")

STAGING_SONGS = TableSpec(
    "staging_songs", STAGING_SONGS_SCHEMA, required=("artist_id", "song_id"),
    widths=_text_widths(STAGING_SONGS_SCHEMA, wide=("artist_location", "artist_name", "title")),
    dist_key="artist_id", sort_key="artist_id")

SONGPLAYS = TableSpec(
    "songplays", SONGPLAYS_SCHEMA,
    required=("songplay_id", "start_time", "user_id", "song_id", "artist_id"),
    widths=_text_widths(SONGPLAYS_SCHEMA), primary_key="songplay_id",
    dist_key="artist_id", sort_key="start_time")

USERS = TableSpec(
    "users", USERS_SCHEMA, required=("user_id",), widths=_text_widths(USERS_SCHEMA),
    primary_key="user_id", sort_key="level")

SONGS = TableSpec(
    "songs", SONGS_SCHEMA, required=("song_id",),
    widths=_text_widths(SONGS_SCHEMA, wide=("title",)), primary_key="song_id", sort_key="year")

ARTISTS = TableSpec(
    "artists", ARTISTS_SCHEMA, required=("artist_id",), widths=_text_widths(ARTISTS_SCHEMA),
    primary_key="artist_id")

TIME = TableSpec(
    "time", TIME_SCHEMA, required=("start_time",), primary_key="start_time",
    sort_key="start_time")

# Warehouse tables in creation order: two staging tables, the fact, then the
# four dimensions.
ALL_TABLES: tuple[TableSpec, ...] = (
    STAGING_EVENTS, STAGING_SONGS, SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
STAR_TABLES: tuple[TableSpec, ...] = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
STAGING_TABLES: tuple[TableSpec, ...] = (STAGING_EVENTS, STAGING_SONGS)
BY_NAME: dict[str, TableSpec] = {t.name: t for t in ALL_TABLES}

# The fact's columns other than its surrogate key, in table order.  Dense ids
# follow this order.
SONGPLAY_ORDER: tuple[str, ...] = tuple(SONGPLAYS.columns[1:])
