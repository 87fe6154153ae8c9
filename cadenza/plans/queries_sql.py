"""Reference SQL (DuckDB dialect) for the named queries, used to test them.

Statements on deliveries and dimensions read the operational tables, registered
as views under their own names. Reports read the tables of a built warehouse
(``fact``, ``dim_user``, ...), registered the same way. The statements restate the
warehouse rules directly from the sources, without bronze text round trips:
the gate on a typed play is "id and duration non-negative, session present".

Arithmetic is kept exact: minutes are ``(ms + 300) // 600`` hundredths, and
shares are computed on integer hundredths, because DuckDB divides decimals in
floating point. Calendar values use ``timezone('UTC', ...)`` so results do not
depend on the session time zone.
"""

from __future__ import annotations

# Typed candidate rows of both deliveries: the landed batch (src 0) and the raw
# deliveries (src 1), each only if it passes the gate.
_CANDIDATES = """
candidates AS (
    SELECT 0 AS src, 0 AS delivery_id, event_id, user_id, content_id, device_id,
           lower(session_id) AS session_id, started_at, ms_played, completed, source,
           started_at + INTERVAL 1 HOUR AS ingested_at
    FROM playback_events
    WHERE event_id >= 0 AND ms_played >= 0 AND session_id IS NOT NULL AND session_id <> ''
    UNION ALL
    SELECT 1, delivery_id, CAST(event_id AS BIGINT), CAST(user_id AS BIGINT), CAST(content_id AS BIGINT),
           CAST(NULLIF(device_id, '') AS BIGINT), lower(session_id), CAST(started_at AS TIMESTAMPTZ),
           CAST(ms_played AS INTEGER), completed = 'true', source, ingested_at
    FROM raw_deliveries
    WHERE regexp_full_match(event_id, '[0-9]+') AND regexp_full_match(ms_played, '[0-9]+')
      AND session_id IS NOT NULL AND session_id <> ''
)"""


_BATCH_CANDIDATES = _CANDIDATES.replace("candidates AS", "batch_candidates AS").split("UNION ALL")[0] + ")"

_LATE = "(epoch_us(ingested_at) - epoch_us(started_at) > 86400000000)"


def _silver_from(candidates: str, name: str) -> str:
    return f"""
{name} AS (
    SELECT event_id, user_id, content_id, device_id, session_id, started_at, ms_played, completed, source,
           {_LATE} AS is_late, ingested_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, src DESC, delivery_id DESC) AS rn
        FROM {candidates}
    ) WHERE rn = 1
)"""


# Silver of one load over bronze = landed batch + raw deliveries.
SILVER_CTES = _CANDIDATES + "," + _silver_from("candidates", "silver")


# Silver after load 1 (batch only) then load 2 (batch + raw): events already
# loaded keep their load-1 copy.
TWO_LOAD_SILVER_CTES = (
    _CANDIDATES
    + ","
    + _BATCH_CANDIDATES
    + ","
    + _silver_from("batch_candidates", "silver1")
    + ","
    + _silver_from("candidates", "silver_all")
    + """,
silver2 AS (
    SELECT * FROM silver1
    UNION ALL
    SELECT * FROM silver_all WHERE event_id NOT IN (SELECT event_id FROM silver1)
)"""
)

# Subscriptions after applying every plan change in (changed_at, change_id)
# order: open rows close at the user's first change, and each change opens a
# row that ends at the user's next change.
APPLIED_SUBSCRIPTIONS_CTES = """
changes AS (SELECT DISTINCT change_id, user_id, plan_id, changed_at FROM plan_changes),
ordered AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at, change_id) AS next_at,
           row_number() OVER (PARTITION BY user_id ORDER BY changed_at, change_id) AS rn
    FROM changes
),
firsts AS (SELECT user_id, changed_at AS close_at FROM ordered WHERE rn = 1),
applied AS (
    SELECT s.subscription_id, s.user_id, s.plan_id, s.started_at,
           CASE WHEN s.ended_at IS NULL AND f.close_at IS NOT NULL THEN f.close_at ELSE s.ended_at END AS ended_at,
           CASE WHEN s.ended_at IS NULL AND f.close_at IS NOT NULL THEN 'expired' ELSE s.status END AS status
    FROM subscriptions s LEFT JOIN firsts f ON f.user_id = s.user_id
    UNION ALL
    SELECT NULL, user_id, plan_id, changed_at, next_at, CASE WHEN next_at IS NULL THEN 'active' ELSE 'expired' END
    FROM ordered
)"""

DIMS_CTES = (
    """
dim_content AS (
    SELECT CAST(row_number() OVER (ORDER BY m.content_id) AS INTEGER) AS content_sk, m.content_id, m.title,
           m.content_type, a.artist_name, m.duration_seconds, m.release_date, m.is_explicit
    FROM media m LEFT JOIN artists a ON a.artist_id = m.artist_id
),
dim_device AS (
    SELECT CAST(row_number() OVER (ORDER BY device_id) AS INTEGER) AS device_sk, device_id, device_type, os_version
    FROM devices
),
dim_date AS (
    SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
           CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
           CAST(weekofyear(d) AS INTEGER) AS iso_week, dayname(d) AS weekday
    FROM generate_series(DATE '2024-01-01', DATE '2024-04-30', INTERVAL 1 DAY) AS g(d)
)"""
)


FACT_COLUMNS = "event_id, started_at, user_sk, content_sk, device_sk, date_key, minutes_played, play_count, completed_plays"

LISTENING_BY_TIER_SQL = """
WITH tiers AS (
    SELECT du.plan_code, dt.year, dt.month, CAST(sum(f.minutes_played) AS DECIMAL(20,2)) AS minutes,
           CAST(sum(f.play_count) AS BIGINT) AS plays
    FROM fact f JOIN dim_user du ON du.user_sk = f.user_sk JOIN dim_date dt ON dt.date_key = f.date_key
    GROUP BY 1, 2, 3
),
shares AS (
    SELECT *, CAST(minutes * 100 AS HUGEINT) AS c, CAST(sum(minutes) OVER () * 100 AS HUGEINT) AS t FROM tiers
)
SELECT plan_code, year, month, minutes, plays,
       CASE WHEN t = 0 THEN NULL ELSE CAST((2000 * c + t) // (2 * t) AS DOUBLE) / 10 END AS pct_of_total,
       CAST(rank() OVER (ORDER BY minutes DESC) AS INTEGER) AS tier_rank
FROM shares
ORDER BY minutes DESC, plan_code, year, month
"""

PERIOD_MINUTES_BY_TIER_SQL = """
SELECT du.plan_code, CAST(sum(f.minutes_played) AS DECIMAL(20,2)) AS minutes
FROM fact f JOIN dim_user du ON du.user_sk = f.user_sk
WHERE f.started_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND f.started_at < TIMESTAMPTZ '2024-02-01 00:00:00+00'
GROUP BY 1
"""

USER_TIER_SPLIT_SQL = """
SELECT du.user_id, du.plan_code, min(f.started_at) AS first_play, max(f.started_at) AS last_play,
       CAST(sum(f.play_count) AS BIGINT) AS plays, CAST(sum(f.minutes_played) AS DECIMAL(20,2)) AS minutes
FROM fact f JOIN dim_user du ON du.user_sk = f.user_sk
GROUP BY 1, 2
ORDER BY 1, 3, 2
"""

DIM_CONTENT_LOAD_SQL = "WITH " + DIMS_CTES + "\nSELECT * FROM dim_content\n"
DIM_DEVICE_LOAD_SQL = "WITH " + DIMS_CTES + "\nSELECT * FROM dim_device\n"
DIM_DATE_BUILD_SQL = "WITH " + DIMS_CTES + "\nSELECT * FROM dim_date\n"


DEDUP_LATEST_SQL = "WITH " + SILVER_CTES + "\nSELECT event_id, user_id, content_id, device_id, session_id, started_at, ms_played, completed, source, ingested_at, is_late FROM silver\n"

LATE_EVENTS_BY_DAY_SQL = "WITH " + SILVER_CTES + """
SELECT CAST(timezone('UTC', started_at) AS DATE) AS play_date, count(*) AS events,
       count(*) FILTER (WHERE is_late) AS late_events,
       max(CAST(epoch_us(ingested_at) - epoch_us(started_at) AS DOUBLE) / 1000000) AS max_delay_seconds
FROM silver GROUP BY 1
"""

EVENT_ARRIVAL_AUDIT_SQL = "WITH " + SILVER_CTES + """
SELECT event_id, started_at, ingested_at, is_late FROM silver
WHERE event_id IN (SELECT event_id FROM purge_requests)
"""

# Bronze as text, for the queries that look at raw rows.
_BRONZE_TEXT = """
bronze AS (
    SELECT 0 AS src, 0 AS delivery_id, CAST(event_id AS VARCHAR) AS event_id, CAST(ms_played AS VARCHAR) AS ms_played,
           session_id, 'mobile_app' AS source_system,
           'plays_' || strftime(timezone('UTC', started_at), '%Y%m%d') || '.jsonl' AS source_file,
           started_at + INTERVAL 1 HOUR AS ingested_at
    FROM playback_events
    UNION ALL
    SELECT 1, delivery_id, event_id, ms_played, session_id, source_system, source_file, ingested_at FROM raw_deliveries
),
gated AS (
    SELECT *, coalesce(regexp_full_match(event_id, '[0-9]+'), false) AS ok_id,
           coalesce(regexp_full_match(ms_played, '[0-9]+'), false) AS ok_ms,
           coalesce(session_id <> '', false) AS ok_session
    FROM bronze
)"""

QUARANTINE_REJECTED_ROWS_SQL = "WITH " + _BRONZE_TEXT + """
SELECT event_id, ms_played, session_id, source_file, ingested_at,
       CASE WHEN NOT ok_id THEN 'bad_event_id' WHEN NOT ok_ms THEN 'bad_ms_played' ELSE 'missing_session' END AS reason
FROM gated WHERE NOT (ok_id AND ok_ms AND ok_session)
"""

BRONZE_LANDING_AUDIT_SQL = "WITH " + _BRONZE_TEXT + """
SELECT source_system, source_file, count(*) AS rows,
       count(*) FILTER (WHERE ok_id AND ok_ms AND ok_session) AS passed,
       count(DISTINCT CASE WHEN ok_id AND ok_ms AND ok_session THEN CAST(event_id AS BIGINT) END) AS distinct_events,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM gated GROUP BY 1, 2
"""

DUPLICATE_DELIVERY_REPORT_SQL = "WITH " + _CANDIDATES + """,
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY event_id) AS copies,
           row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, src DESC, delivery_id DESC) AS rn
    FROM candidates
)
SELECT event_id, CAST(max(copies) AS BIGINT) AS copies,
       CAST(count(DISTINCT (user_id, content_id, device_id, session_id, started_at, ms_played, completed)) AS BIGINT) AS distinct_versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       max(CASE WHEN rn = 1 THEN ms_played END) AS winner_ms_played
FROM ranked WHERE copies >= 2 GROUP BY event_id
"""


READ_SOURCES_SQL = """
SELECT 'playback_events' AS table_name, count(*) AS row_count, 9 AS column_count,
       CAST(count(*) * 9 - count(event_id) - count(user_id) - count(content_id) - count(device_id) - count(session_id)
            - count(started_at) - count(ms_played) - count(completed) - count(source) AS BIGINT) AS null_cells
FROM playback_events
UNION ALL SELECT 'subscriptions', count(*), 6,
       count(*) * 6 - count(subscription_id) - count(user_id) - count(plan_id) - count(started_at) - count(ended_at) - count(status)
FROM subscriptions
UNION ALL SELECT 'plans', count(*), 3, count(*) * 3 - count(plan_id) - count(plan_code) - count(monthly_price) FROM plans
UNION ALL SELECT 'accounts', count(*), 3, count(*) * 3 - count(user_id) - count(country) - count(signup_at) FROM accounts
UNION ALL SELECT 'media', count(*), 7,
       count(*) * 7 - count(content_id) - count(artist_id) - count(title) - count(content_type) - count(duration_seconds)
       - count(release_date) - count(is_explicit)
FROM media
UNION ALL SELECT 'artists', count(*), 2, count(*) * 2 - count(artist_id) - count(artist_name) FROM artists
UNION ALL SELECT 'devices', count(*), 3, count(*) * 3 - count(device_id) - count(device_type) - count(os_version) FROM devices
"""

LOAD_ONCE_SQL = """
SELECT 1 AS attempt, count(*) AS rows_offered, count(*) AS rows_landed, count(*) AS bronze_rows FROM playback_events
UNION ALL
SELECT 2, (SELECT count(*) FROM raw_deliveries), 0, (SELECT count(*) FROM playback_events)
"""


REVERT_PLAN_CHANGES_SQL = "SELECT * FROM subscriptions\n"


STREAMING_WEEKLY_MINUTES_SQL = "WITH " + SILVER_CTES + """
SELECT user_id, timezone('UTC', CAST(date_trunc('week', CAST(timezone('UTC', started_at) AS DATE)) AS TIMESTAMP)) AS week,
       count(*) AS plays,
       CAST(sum(CAST((ms_played + 300) // 600 AS DECIMAL(18,0)) * 0.01) AS DECIMAL(20,2)) AS minutes
FROM silver GROUP BY 1, 2
"""

STREAMING_TIER_MINUTES_DAILY_SQL = """
SELECT du.plan_code, dt.full_date, CAST(sum(f.play_count) AS BIGINT) AS plays,
       CAST(sum(f.minutes_played) AS DECIMAL(20,2)) AS minutes
FROM fact f JOIN dim_user du ON du.user_sk = f.user_sk JOIN dim_date dt ON dt.date_key = f.date_key
GROUP BY 1, 2
"""

STREAMING_QUARANTINE_SQL = """
SELECT delivery_id, event_id, ms_played, session_id, ingested_at,
       CASE WHEN NOT coalesce(regexp_full_match(event_id, '[0-9]+'), false) THEN 'bad_event_id'
            WHEN NOT coalesce(regexp_full_match(ms_played, '[0-9]+'), false) THEN 'bad_ms_played'
            ELSE 'missing_session' END AS reason
FROM raw_deliveries
WHERE NOT (coalesce(regexp_full_match(event_id, '[0-9]+'), false) AND coalesce(regexp_full_match(ms_played, '[0-9]+'), false)
           AND coalesce(session_id <> '', false))
"""


DAILY_ACTIVE_LISTENERS_SQL = """
SELECT dt.full_date, du.plan_code, count(DISTINCT du.user_id) AS listeners, CAST(sum(f.play_count) AS BIGINT) AS plays,
       CAST(sum(f.minutes_played) AS DECIMAL(20,2)) AS minutes
FROM fact f JOIN dim_user du ON du.user_sk = f.user_sk JOIN dim_date dt ON dt.date_key = f.date_key
GROUP BY 1, 2
"""
