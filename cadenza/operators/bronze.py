"""Bronze: raw plays as text, with provenance, append-only.

Bronze keeps every delivered record, broken ones included, so nothing is lost
before the quality gate. All payload fields are text; provenance adds the
source system, a per-day file label, a JSON copy of five fields and the
arrival time. ``bronze_id`` is a row id that grows with every append.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.columns import utc_date
from cadenza.sources.schemas import BRONZE, BRONZE_TEXT_FIELDS, names

# Text form of instants written to bronze; it carries the offset, so it casts
# back to the same instant whatever the session time zone.
INSTANT_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"

#: How long after its start an operational play reaches bronze.
ARRIVAL_DELAY = dt.timedelta(hours=1)

PAYLOAD_FIELDS = ("event_id", "user_id", "content_id", "started_at", "ms_played")


def land_events(
    events: DataFrame,
    *,
    source_system: str = "mobile_app",
    arrival_delay: dt.timedelta = ARRIVAL_DELAY,
) -> DataFrame:
    """Turn typed operational plays into bronze text rows (without ``bronze_id``).

    Integers become plain decimal text, booleans ``true``/``false``, the start
    instant text with its offset; NULL stays NULL. ``ingested_at`` is the start
    plus ``arrival_delay``. One output row per input row, repeats included.
    """
    started = F.col("started_at")
    started_text = F.date_format(started, INSTANT_TEXT_FORMAT)
    # Numbers and instants need no escapes, so the JSON is put together from the texts that are made anyway.
    values = {c: F.col(c).cast("string") for c in PAYLOAD_FIELDS} | {"started_at": F.concat(F.lit('"'), started_text, F.lit('"'))}
    fields = [F.concat(F.lit(f'"{c}":'), F.coalesce(values[c], F.lit("null"))) for c in PAYLOAD_FIELDS]
    payload = F.concat(F.lit("{"), F.concat_ws(",", *fields), F.lit("}"))
    text = {
        "event_id": F.col("event_id").cast("string"),
        "user_id": F.col("user_id").cast("string"),
        "content_id": F.col("content_id").cast("string"),
        "device_id": F.col("device_id").cast("string"),
        "session_id": F.col("session_id").cast("string"),
        "started_at": started_text,
        "ms_played": F.col("ms_played").cast("string"),
        "completed": F.col("completed").cast("string"),
        "source": F.col("source").cast("string"),
        "source_system": F.lit(source_system),
        "source_file": F.concat(F.lit("plays_"), F.date_format(utc_date(started), "yyyyMMdd"), F.lit(".jsonl")),
        "raw_payload": payload,
    }
    delay_us = int(arrival_delay / dt.timedelta(microseconds=1))
    ingested = F.timestamp_micros(F.unix_micros(started) + F.lit(delay_us))
    return events.select(*[text[c].alias(c) for c in BRONZE_TEXT_FIELDS], ingested.alias("ingested_at"))


def raw_as_bronze(raw: DataFrame, *, now: Column | None = None) -> DataFrame:
    """Raw deliveries as bronze text rows, copied unchanged; a missing arrival becomes the load time.

    ``delivery_id`` is kept so that ids can follow delivery order.
    """
    arrival = F.coalesce(F.col("ingested_at"), now if now is not None else F.current_timestamp())
    return raw.select("delivery_id", *BRONZE_TEXT_FIELDS, arrival.alias("ingested_at"))


def high_water_mark(bronze: DataFrame) -> Column:
    """The largest ``bronze_id`` so far (0 for an empty bronze), as a scalar subquery. Reads one column."""
    return bronze.agg(F.coalesce(F.max("bronze_id"), F.lit(0).cast("long"))).scalar()


def number_rows(batch: DataFrame, bronze: DataFrame, order_by: str | None = None) -> DataFrame:
    """Give every batch row a ``bronze_id`` greater than every id already in ``bronze``.

    With ``order_by`` (a unique numeric column such as ``delivery_id``) ids grow
    with that column; otherwise they are distinct but in no particular order.
    Neither form shuffles the batch: the offsets are scalar subqueries.
    """
    after = high_water_mark(bronze)
    if order_by is None:
        numbered = batch.withColumn("bronze_id", after + F.lit(1) + F.monotonically_increasing_id())
    else:
        first = batch.agg(F.min(order_by)).scalar()
        numbered = batch.withColumn("bronze_id", after + F.lit(1) + (F.col(order_by) - first))
    return numbered.select(*names(BRONZE))
