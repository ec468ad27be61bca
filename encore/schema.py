"""Table specifications of the staging and star tables.

A :class:`TableSpec` holds what the warehouse declares for a table: column
names and Spark types in declaration order, the required (NOT NULL or primary
key) columns, string widths in UTF-8 bytes, the declared primary key, foreign
keys, and the storage layout (bucket key, sort key, replication for joins).
The loaders, builders, constraint checks and the table catalog all read these
specs, so the declarations live in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Default width of an undeclared VARCHAR, in UTF-8 bytes.
DEFAULT_WIDTH = 256


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    primary_key: str | None = None
    required: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    generated_id: str | None = None
    foreign_keys: tuple[tuple[str, str, str], ...] = ()
    bucket_by: str | None = None
    sort_by: str | None = None
    replicated: bool = False

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def payload_columns(self) -> list[str]:
        """Columns other than the generated id."""
        return [c for c, _ in self.columns if c != self.generated_id]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]

    def string_columns(self) -> list[str]:
        return [c for c, t in self.columns if isinstance(t, T.StringType)]

    def width_of(self, column: str) -> int:
        return self.widths.get(column, DEFAULT_WIDTH)

    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t.simpleString()}" for c, t in self.columns)


S, I, L, D, H = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.ShortType()

STAGING_EVENTS = TableSpec(
    name="staging_events",
    columns=(
        ("id", L), ("artist", S), ("auth", S), ("firstName", S), ("gender", S),
        ("itemInSession", H), ("lastName", S), ("length", D), ("level", S),
        ("location", S), ("method", S), ("page", S), ("registration", D),
        ("sessionId", L), ("song", S), ("status", H), ("ts", L), ("userAgent", S),
        ("userId", I),
    ),
    primary_key="id",
    required=("id",),
    widths={"gender": 3, "method": 3},
    generated_id="id",
)

STAGING_SONGS = TableSpec(
    name="staging_songs",
    columns=(
        ("id", I), ("num_songs", I), ("artist_id", S), ("artist_latitude", D),
        ("artist_longitude", D), ("artist_location", S), ("artist_name", S),
        ("song_id", S), ("title", S), ("duration", D), ("year", H),
    ),
    primary_key="id",
    required=("id",),
    generated_id="id",
)

USERS = TableSpec(
    name="users",
    columns=(("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)),
    primary_key="user_id",
    required=("user_id", "first_name", "last_name"),
    widths={"gender": 4, "level": 20},
    replicated=True,
)

SONGS = TableSpec(
    name="songs",
    columns=(("song_id", S), ("title", S), ("artist_id", S), ("year", H), ("duration", D)),
    primary_key="song_id",
    required=("song_id", "title", "artist_id"),
    bucket_by="artist_id",
    sort_by="artist_id",
)

ARTISTS = TableSpec(
    name="artists",
    columns=(("artist_id", S), ("name", S), ("location", S), ("latitude", D), ("longitude", D)),
    primary_key="artist_id",
    required=("artist_id", "name"),
    replicated=True,
)

TIME = TableSpec(
    name="time",
    columns=(("start_time", L), ("hour", H), ("day", H), ("week", H), ("month", H),
             ("year", H), ("week_day", H)),
    primary_key="start_time",
    required=("start_time", "hour", "day", "week", "month", "year", "week_day"),
    sort_by="start_time",
    replicated=True,
)

SONGPLAYS = TableSpec(
    name="songplays",
    columns=(("id", L), ("start_time", L), ("user_id", I), ("level", S), ("song_id", S),
             ("artist_id", S), ("session_id", L), ("location", S), ("user_agent", S)),
    primary_key="id",
    required=("id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id"),
    generated_id="id",
    foreign_keys=(("start_time", "time", "start_time"), ("user_id", "users", "user_id"),
                  ("song_id", "songs", "song_id"), ("artist_id", "artists", "artist_id")),
    bucket_by="song_id",
    sort_by="start_time",
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (USERS, SONGS, ARTISTS, TIME, SONGPLAYS)
ALL_TABLES = STAGING_TABLES + STAR_TABLES
SPECS = {spec.name: spec for spec in ALL_TABLES}

# Fields of a raw log record, in declaration order (staging_events without id).
LOG_FIELDS = tuple(STAGING_EVENTS.payload_columns)
# Numeric log fields; a JSON string there is a number sent as text.
LOG_NUMERIC_FIELDS = tuple(
    c for c, t in STAGING_EVENTS.columns
    if c != "id" and not isinstance(t, T.StringType) and c != "userId")
# Fields of a raw catalog record, in declaration order (staging_songs without id).
SONG_FIELDS = tuple(STAGING_SONGS.payload_columns)

# The parsed log table as it arrives, before staging: source names, raw types.
RAW_LOG_EVENTS = T.StructType([
    T.StructField(c, t) for c, t in (
        ("log_file", S), ("artist", S), ("auth", S), ("firstName", S), ("gender", S),
        ("itemInSession", L), ("lastName", S), ("length", D), ("level", S), ("location", S),
        ("method", S), ("page", S), ("registration", D), ("sessionId", L), ("song", S),
        ("status", L), ("ts", L), ("userAgent", S), ("userId", S))
])
