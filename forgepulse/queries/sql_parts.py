"""Common table expressions (CTEs) shared by the SQL queries. Timestamps are timezone-naive UTC."""

EVENT_COLUMNS = (
    "event_id, event_type, actor_id, actor_login, repo_id, repo_name, created_at"
)
VERSION_ORDER = "created_at, event_type, actor_id, actor_login, repo_id, repo_name"
FILE_HOUR = "(left(file_name, 10)::TIMESTAMP + to_hours(split_part(file_name[12:], '.', 1)::INT))"

EVENTS_CTE = """events AS (
    SELECT * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at),
           make_timestamp(epoch_us(created_at))::DATE AS event_date
    FROM activity_events)"""

LANDED_CTE = f"""landed AS (
    SELECT id AS event_id, type AS event_type, actor.id AS actor_id, actor.login AS actor_login,
           repo.id AS repo_id, repo.name AS repo_name, date_trunc('second', l.created_at) AS created_at,
           l.created_at::DATE AS event_date, file_name, {FILE_HOUR} AS file_hour,
           date_diff('hour', date_trunc('hour', l.created_at), file_hour) AS hours_late
    FROM landed_events l)"""

PAYLOADS_CTE = """payloads AS (
    SELECT *, repo.id AS repo_id, date_trunc('second', created_at) AS happened_at,
           CASE WHEN json_valid(payload) THEN payload END::JSON AS doc
    FROM landed_events WHERE repo.id IS NOT NULL)"""

NEW_EVENTS_CTE = f"""new_events AS (
    SELECT * FROM landed ANTI JOIN events USING (event_id) WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {VERSION_ORDER}) = 1)"""


def build_line_validation_ctes(table: str) -> str:
    """Build CTEs for parsed lines (``objects``), rejection reasons (``judged``) and valid events (``good``)."""
    return rf"""objects AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*[{{]') THEN line END::JSON AS doc
    FROM {table} WHERE regexp_matches(line, '\S')),
judged AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'not_object'
        WHEN NOT regexp_full_match(doc->>'id', '[0-9]+')
          OR (doc->>'id') IS NOT NULL AND try_cast(doc->>'id' AS BIGINT) IS NULL THEN 'bad_id'
        WHEN NOT regexp_full_match(doc->>'created_at',
                '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
          OR (doc->>'created_at') IS NOT NULL AND try_cast(doc->>'created_at' AS TIMESTAMPTZ) IS NULL THEN 'bad_time'
        END AS reason
    FROM objects),
good AS (
    SELECT try_cast(doc->>'id' AS BIGINT) AS event_id, doc->>'type' AS event_type,
           (doc->>'$.actor.id')::BIGINT AS actor_id, doc->>'$.actor.login' AS actor_login,
           (doc->>'$.repo.id')::BIGINT AS repo_id, doc->>'$.repo.name' AS repo_name,
           make_timestamp(epoch_us(try_cast(doc->>'created_at' AS TIMESTAMPTZ))) AS exact_time,
           date_trunc('second', exact_time) AS created_at, doc, line_id, file_name, {FILE_HOUR} AS file_hour
    FROM judged WHERE reason IS NULL)"""


LINES_CTE = build_line_validation_ctes("archive_lines")

ACCEPTED_COUNTS_CTE = f"""accepted AS (
    SELECT *, {FILE_HOUR} AS file_hour FROM watch_batches WHERE name IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY file_name, name) = 1)"""

DAILY_WATCHES_CTE = """daily AS (
    SELECT repo_name, event_date, count(*) AS watch_count FROM events
    WHERE event_type = 'WatchEvent' AND repo_name IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL)"""

HUMAN_EVENTS_CTE = """human_events AS (
    SELECT * FROM events
    ANTI JOIN (SELECT actor_id FROM events WHERE ends_with(actor_login, '[bot]')) USING (actor_id)
    WHERE actor_id IS NOT NULL)"""

REQUESTS_CTE = """requests AS (
    SELECT request_id, event_type, coalesce(start_date, date_trunc('month', asked_on)::DATE) AS period_start,
           coalesce(end_date, asked_on) AS period_end
    FROM dashboard_requests)"""

JSON_KIND = """CASE json_type(value) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END"""
