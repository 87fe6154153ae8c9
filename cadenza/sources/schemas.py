"""Declared schemas of the operational sources and of every warehouse table.

Nothing is inferred: sources are read with these schemas and checked against
the files' own schemas, and every warehouse table is written with these types.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG, INT, STR, TS, BOOL, DATE = (
    T.LongType(),
    T.IntegerType(),
    T.StringType(),
    T.TimestampType(),
    T.BooleanType(),
    T.DateType(),
)
PRICE = T.DecimalType(6, 2)
MINUTES = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# ---------------------------------------------------------------- operational sources
PLAYBACK_EVENTS = _schema(
    ("event_id", LONG),
    ("user_id", LONG),
    ("content_id", LONG),
    ("device_id", LONG),
    ("session_id", STR),
    ("started_at", TS),
    ("ms_played", INT),
    ("completed", BOOL),
    ("source", STR),
)
RAW_DELIVERIES = _schema(
    ("delivery_id", LONG),
    ("event_id", STR),
    ("user_id", STR),
    ("content_id", STR),
    ("device_id", STR),
    ("session_id", STR),
    ("started_at", STR),
    ("ms_played", STR),
    ("completed", STR),
    ("source", STR),
    ("source_system", STR),
    ("source_file", STR),
    ("raw_payload", STR),
    ("ingested_at", TS),
)
ACCOUNTS = _schema(("user_id", LONG), ("country", STR), ("signup_at", TS))
PLANS = _schema(("plan_id", INT), ("plan_code", STR), ("monthly_price", PRICE))
SUBSCRIPTIONS = _schema(
    ("subscription_id", LONG),
    ("user_id", LONG),
    ("plan_id", INT),
    ("started_at", TS),
    ("ended_at", TS),
    ("status", STR),
)
PLAN_CHANGES = _schema(("change_id", LONG), ("user_id", LONG), ("plan_id", INT), ("changed_at", TS))
PLAN_SWITCHES = _schema(("switch_id", LONG), ("user_id", LONG), ("plan_id", INT), ("requested_at", TS), ("effective_at", TS))
MEDIA = _schema(
    ("content_id", LONG),
    ("artist_id", LONG),
    ("title", STR),
    ("content_type", STR),
    ("duration_seconds", INT),
    ("release_date", DATE),
    ("is_explicit", BOOL),
)
ARTISTS = _schema(("artist_id", LONG), ("artist_name", STR))
DEVICES = _schema(("device_id", LONG), ("device_type", STR), ("os_version", STR))
PURGE_REQUESTS = _schema(("request_id", LONG), ("event_id", LONG), ("requested_at", TS), ("reason", STR))

SOURCES: dict[str, T.StructType] = {
    "playback_events": PLAYBACK_EVENTS,
    "raw_deliveries": RAW_DELIVERIES,
    "accounts": ACCOUNTS,
    "plans": PLANS,
    "subscriptions": SUBSCRIPTIONS,
    "plan_changes": PLAN_CHANGES,
    "plan_switches": PLAN_SWITCHES,
    "media": MEDIA,
    "artists": ARTISTS,
    "devices": DEVICES,
    "purge_requests": PURGE_REQUESTS,
}

# The seven tables the warehouse is modelled from.
OPERATIONAL_TABLES = ("playback_events", "subscriptions", "plans", "accounts", "media", "artists", "devices")

# ---------------------------------------------------------------- warehouse tables
BRONZE_TEXT_FIELDS = (
    "event_id",
    "user_id",
    "content_id",
    "device_id",
    "session_id",
    "started_at",
    "ms_played",
    "completed",
    "source",
    "source_system",
    "source_file",
    "raw_payload",
)
BRONZE = _schema(("bronze_id", LONG), *[(c, STR) for c in BRONZE_TEXT_FIELDS], ("ingested_at", TS))

TYPED_EVENTS = _schema(
    ("bronze_id", LONG),
    ("event_id", LONG),
    ("user_id", LONG),
    ("content_id", LONG),
    ("device_id", LONG),
    ("session_id", STR),
    ("started_at", TS),
    ("ms_played", INT),
    ("completed", BOOL),
    ("source", STR),
    ("ingested_at", TS),
)
SILVER = _schema(
    ("event_id", LONG),
    ("user_id", LONG),
    ("content_id", LONG),
    ("device_id", LONG),
    ("session_id", STR),
    ("started_at", TS),
    ("ms_played", INT),
    ("completed", BOOL),
    ("source", STR),
    ("is_late", BOOL),
    ("ingested_at", TS),
    ("silver_loaded_at", TS),
)
HISTORY = _schema(
    ("user_id", LONG),
    ("country", STR),
    ("plan_code", STR),
    ("monthly_price", PRICE),
    ("valid_from", TS),
    ("valid_to", TS),
    ("is_current", BOOL),
)
DIM_USER = _schema(("user_sk", INT), *[(f.name, f.dataType) for f in HISTORY.fields])
DIM_CONTENT = _schema(
    ("content_sk", INT),
    ("content_id", LONG),
    ("title", STR),
    ("content_type", STR),
    ("artist_name", STR),
    ("duration_seconds", INT),
    ("release_date", DATE),
    ("is_explicit", BOOL),
)
DIM_DEVICE = _schema(("device_sk", INT), ("device_id", LONG), ("device_type", STR), ("os_version", STR))
DIM_DATE = _schema(
    ("date_key", INT),
    ("full_date", DATE),
    ("year", INT),
    ("month", INT),
    ("iso_week", INT),
    ("weekday", STR),
)
FACT = _schema(
    ("event_id", LONG),
    ("started_at", TS),
    ("user_sk", INT),
    ("content_sk", INT),
    ("device_sk", INT),
    ("date_key", INT),
    ("minutes_played", MINUTES),
    ("play_count", INT),
    ("completed_plays", INT),
)
FACT_WITH_MONTH = _schema(*[(f.name, f.dataType) for f in FACT.fields], ("month_key", INT))
QUARANTINE = _schema(
    ("event_id", STR),
    ("ms_played", STR),
    ("session_id", STR),
    ("source_file", STR),
    ("ingested_at", TS),
    ("reason", STR),
)

# Plan changes prepared for a day-by-day replay: per (user, UTC day) chain.
REPLAY_CHANGES = _schema(
    ("change_id", LONG),
    ("user_id", LONG),
    ("plan_id", INT),
    ("changed_at", TS),
    ("_day", DATE),
    ("_next_at", TS),
    ("_first", BOOL),
)

# What applying plan changes did to each subscription row it opened or closed.
SUBSCRIPTION_CHANGES = _schema(("subscription_id", LONG), ("opened", BOOL), ("status", STR))

# Row counts compared after each daily load.
RECONCILIATION = _schema(("silver_rows", LONG), ("fact_rows", LONG), ("difference", LONG))

# Minutes and plays per tier and month as each monthly close published them.
CLOSES = _schema(
    ("close_month", DATE),
    ("plan_code", STR),
    ("year", INT),
    ("month", INT),
    ("minutes", T.DecimalType(20, 2)),
    ("plays", LONG),
    ("prev_minutes", T.DecimalType(20, 2)),
)
# Events whose plays must never come back.
ERASED = _schema(("event_id", LONG))

WAREHOUSE_TABLES: dict[str, T.StructType] = {
    "bronze": BRONZE,
    "silver": SILVER,
    "history": HISTORY,
    "dim_user": DIM_USER,
    "dim_content": DIM_CONTENT,
    "dim_device": DIM_DEVICE,
    "dim_date": DIM_DATE,
    "fact": FACT_WITH_MONTH,
    "quarantine": QUARANTINE,
    "subscriptions": SUBSCRIPTIONS,
    "replay_changes": REPLAY_CHANGES,
    "subscription_changes": SUBSCRIPTION_CHANGES,
    "reconciliation": RECONCILIATION,
    "closes": CLOSES,
    "erased": ERASED,
}

# Tables partitioned by event-time month. In silver the month is only part of the path.
MONTH_PARTITIONED = frozenset({"fact", "silver"})


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
