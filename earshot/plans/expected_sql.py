"""Expected results in SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant is a complete statement over the raw tables registered as
views under their own names (raw_event_files, raw_users, raw_episodes,
user_extracts, episode_extracts), written independently of the Spark code so
tests can compare the two. Repeated JSON keys keep their last value, so
fields are read with ``json_each`` rather than path extraction (which keeps
the first).
"""

# Staged and quarantined events, shared by the statements below.
EVENT_CTES = r"""
WITH lines AS (
    SELECT row_number() OVER () AS rid, data, source_file_loaded_at, source_file_name
    FROM raw_event_files
),
json_lines AS (
    SELECT * FROM lines WHERE regexp_matches(data, '\S') AND json_valid(data)
),
members AS (
    SELECT l.rid, j.key,
        max_by(struct_pack(t := CASE WHEN j.type = 'NULL' THEN NULL
                                     WHEN j.type = 'VARCHAR' THEN json_extract_string(j.value, '$')
                                     ELSE CAST(j.value AS VARCHAR) END), j.id).t AS v
    FROM json_lines l, json_each(l.data) j
    WHERE json_type(l.data) = 'OBJECT'
      AND j.key IN ('user_id', 'episode_id', 'timestamp', 'event_type', 'duration')
    GROUP BY l.rid, j.key
),
fields AS (
    SELECT l.rid, l.data, l.source_file_loaded_at, l.source_file_name,
        max(CASE WHEN m.key = 'user_id' THEN m.v END) AS user_id,
        max(CASE WHEN m.key = 'episode_id' THEN m.v END) AS episode_id,
        max(CASE WHEN m.key = 'timestamp' THEN m.v END) AS "timestamp",
        max(CASE WHEN m.key = 'event_type' THEN m.v END) AS event_type,
        max(CASE WHEN m.key = 'duration' THEN m.v END) AS duration
    FROM json_lines l LEFT JOIN members m ON l.rid = m.rid
    GROUP BY l.rid, l.data, l.source_file_loaded_at, l.source_file_name
),
classified AS (
    SELECT *,
        CASE
            WHEN event_type IS NULL THEN 'missing_event_type'
            WHEN event_type NOT IN ('play', 'pause', 'seek', 'complete') THEN 'invalid_event_type'
            WHEN "timestamp" IS NULL OR "timestamp" = '' THEN 'missing_timestamp'
            WHEN NOT regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              OR try_cast(regexp_extract("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') AS TIMESTAMP) IS NULL
              OR NOT regexp_full_match(regexp_replace("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?', ''), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
              THEN 'malformed_timestamp'
            WHEN user_id IS NULL THEN 'missing_user_id'
            WHEN episode_id IS NULL THEN 'missing_episode_id'
            WHEN duration IS NOT NULL AND (NOT regexp_full_match(duration, '-?[0-9]+') OR try_cast(duration AS INTEGER) IS NULL)
              THEN 'other_issue'
        END AS issue_type
    FROM fields
),
staged AS (
    SELECT md5(concat_ws('-', user_id, episode_id, "timestamp", event_type)) AS event_id,
        user_id, episode_id,
        CAST(regexp_extract("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') AS TIMESTAMP) AS event_ts,
        event_type, CAST(duration AS INTEGER) AS duration,
        source_file_loaded_at, source_file_name
    FROM classified WHERE issue_type IS NULL
),
fact AS (
    SELECT event_id, min(event_ts) AS event_ts, min(user_id) AS user_id, min(episode_id) AS episode_id,
        min(event_type) AS event_type, max(duration) AS duration
    FROM staged GROUP BY event_id
),
moments AS (
    SELECT DISTINCT user_id, event_ts FROM staged
),
starts AS (
    -- A session starts where the listener's latest earlier moment, if any, is over 30 minutes ago.
    SELECT m.user_id, m.event_ts AS session_start, row_number() OVER (PARTITION BY m.user_id ORDER BY m.event_ts) AS place
    FROM moments m ASOF LEFT JOIN moments e ON m.user_id = e.user_id AND m.event_ts > e.event_ts
    WHERE e.event_ts IS NULL OR e.event_ts < m.event_ts - INTERVAL '30 minutes'
),
sessions AS (
    SELECT md5(concat_ws('-', o.user_id, CAST(o.place AS VARCHAR))) AS session_id, o.user_id, o.session_start,
        max(s.event_ts) AS session_end, CAST(sum(coalesce(s.duration, 0)) AS BIGINT) AS session_duration
    FROM staged s ASOF JOIN starts o ON s.user_id = o.user_id AND s.event_ts >= o.session_start
    GROUP BY o.user_id, o.place, o.session_start
),
pairs AS (
    SELECT episode_id, user_id, max(CASE WHEN event_type = 'complete' THEN 1 ELSE 0 END) AS completed
    FROM staged WHERE event_type IN ('play', 'complete')
    GROUP BY episode_id, user_id
    HAVING max(CASE WHEN event_type = 'play' THEN 1 ELSE 0 END) = 1
),
engagement AS (
    SELECT episode_id, CAST(count(*) AS BIGINT) AS unique_plays, CAST(sum(completed) AS BIGINT) AS unique_completions,
        CAST(((2000 * sum(completed) + count(*)) // (2 * count(*))) / 1000.0 AS DECIMAL(4, 3)) AS completion_rate
    FROM pairs GROUP BY episode_id
)
"""

STAGED_EVENTS_SQL = EVENT_CTES + """
SELECT event_id, user_id, episode_id, event_ts, event_type, duration FROM staged
"""

QUARANTINED_EVENTS_SQL = EVENT_CTES + r"""
SELECT regexp_replace(data, '\r$', '') AS data, user_id, episode_id, "timestamp", event_type, duration, issue_type
FROM classified WHERE issue_type IS NOT NULL
"""

DEAD_LETTER_LINES_SQL = r"""
SELECT data, source_file_loaded_at, source_file_name FROM raw_event_files
WHERE regexp_matches(data, '\S') AND NOT json_valid(data)
"""

EVENT_FACT_SQL = EVENT_CTES + """
SELECT event_id, event_ts, user_id, episode_id, event_type, duration FROM fact
"""

LISTENING_SESSIONS_SQL = EVENT_CTES + """
SELECT session_id, user_id, session_start, session_end, session_duration FROM sessions
"""

USER_SESSION_METRICS_SQL = EVENT_CTES + """
SELECT user_id, CAST(avg(session_duration) AS DOUBLE) AS avg_session_duration, CAST(count(*) AS BIGINT) AS sessions,
    CAST(min(session_start) AS DATE) AS first_session_date, CAST(max(session_end) AS DATE) AS last_session_date
FROM sessions GROUP BY user_id
"""

EPISODE_ENGAGEMENT_SQL = EVENT_CTES + """
SELECT episode_id, unique_plays, unique_completions, completion_rate FROM engagement
ORDER BY completion_rate DESC, episode_id
"""

TOP_TEN_EPISODES_SQL = EVENT_CTES + """
SELECT episode_id, unique_plays, unique_completions, completion_rate FROM engagement
ORDER BY completion_rate DESC, episode_id LIMIT 10
"""

QUARANTINE_COUNTS_BY_REASON_SQL = EVENT_CTES + """
SELECT issue_type, CAST(count(*) AS BIGINT) AS rows FROM classified WHERE issue_type IS NOT NULL GROUP BY issue_type
"""

DISALLOWED_EVENT_TYPE_COUNTS_SQL = EVENT_CTES + """
SELECT event_type, CAST(count(*) AS BIGINT) AS rows FROM classified
WHERE issue_type IS NOT NULL AND event_type IS NOT NULL AND event_type NOT IN ('play', 'pause', 'seek', 'complete')
GROUP BY event_type
"""

DUPLICATE_EVENT_KEYS_SQL = EVENT_CTES + """
SELECT event_id, CAST(count(*) AS BIGINT) AS occurrences FROM staged GROUP BY event_id HAVING count(*) > 1
"""

DAILY_ACTIVE_LISTENERS_SQL = EVENT_CTES + """
SELECT CAST(event_ts AS DATE) AS event_date, CAST(count(DISTINCT user_id) AS BIGINT) AS listeners
FROM staged GROUP BY 1
"""

DAILY_EVENT_COUNTS_SQL = EVENT_CTES + """
SELECT CAST(event_ts AS DATE) AS event_date, event_type, CAST(count(*) AS BIGINT) AS events FROM fact GROUP BY 1, 2
"""

DAILY_LISTENING_SECONDS_SQL = EVENT_CTES + """
SELECT CAST(event_ts AS DATE) AS event_date, CAST(sum(coalesce(duration, 0)) AS BIGINT) AS seconds,
    CAST(count(*) AS BIGINT) AS events
FROM fact GROUP BY 1
"""

EVENTS_BEFORE_2024_SQL = EVENT_CTES + """
SELECT event_id, event_ts FROM fact WHERE event_ts < TIMESTAMP '2024-01-01 00:00:00'
"""

ONE_DAY_ONE_TYPE_COUNT_SQL = EVENT_CTES + """
SELECT DATE '2024-02-13' AS event_date, 'complete' AS event_type, CAST(count(*) AS BIGINT) AS events
FROM fact WHERE CAST(event_ts AS DATE) = DATE '2024-02-13' AND event_type = 'complete'
"""

ONE_USER_EVENTS_SQL = EVENT_CTES + """
SELECT event_id, event_ts, user_id, episode_id, event_type, duration FROM fact WHERE user_id = 'user_2'
"""

FACT_BY_DAY_SQL = EVENT_CTES + """
SELECT event_id, event_ts, user_id, episode_id, event_type, duration, CAST(event_ts AS DATE) AS event_date FROM fact
"""

STAGED_USERS_SQL = """
SELECT CAST(user_id AS VARCHAR) AS user_id, CAST(signup_date AS DATE) AS signup_date, CAST(country AS VARCHAR) AS country
FROM raw_users
"""

STAGED_EPISODES_SQL = """
SELECT CAST(episode_id AS VARCHAR) AS episode_id, CAST(podcast_id AS VARCHAR) AS podcast_id,
    CAST(title AS VARCHAR) AS title, CAST(release_date AS DATE) AS release_date,
    CAST(duration_seconds AS INTEGER) AS duration_seconds
FROM raw_episodes
"""

COUNTRIES_SQL = """
SELECT DISTINCT country FROM raw_users WHERE country IS NOT NULL
"""

PODCASTS_SQL = """
SELECT podcast_id, CAST(count(DISTINCT episode_id) AS BIGINT) AS episodes FROM raw_episodes
WHERE podcast_id IS NOT NULL GROUP BY podcast_id
"""

PODCAST_ENGAGEMENT_SQL = EVENT_CTES + """
, ep_pod AS (SELECT DISTINCT episode_id, podcast_id FROM raw_episodes WHERE podcast_id IS NOT NULL)
SELECT p.podcast_id, CAST(count(*) AS BIGINT) AS unique_plays, CAST(sum(completed) AS BIGINT) AS unique_completions,
    CAST(((2000 * sum(completed) + count(*)) // (2 * count(*))) / 1000.0 AS DECIMAL(4, 3)) AS completion_rate
FROM pairs JOIN ep_pod p USING (episode_id) GROUP BY p.podcast_id
"""

COUNTRY_ENGAGEMENT_SQL = EVENT_CTES + """
, user_country AS (SELECT DISTINCT user_id, country FROM raw_users)
SELECT c.country, CAST(count(*) AS BIGINT) AS unique_plays, CAST(sum(completed) AS BIGINT) AS unique_completions,
    CAST(((2000 * sum(completed) + count(*)) // (2 * count(*))) / 1000.0 AS DECIMAL(4, 3)) AS completion_rate
FROM pairs LEFT JOIN user_country c USING (user_id) GROUP BY c.country
"""

SESSION_METRICS_BY_COUNTRY_SQL = EVENT_CTES + """
, user_country AS (SELECT DISTINCT user_id, country FROM raw_users)
SELECT c.country, CAST(count(*) AS BIGINT) AS sessions, CAST(avg(session_duration) AS DOUBLE) AS avg_session_duration,
    CAST(count(DISTINCT s.user_id) AS BIGINT) AS listeners
FROM sessions s LEFT JOIN user_country c USING (user_id) GROUP BY c.country
"""

INACTIVE_USERS_SQL = EVENT_CTES + """
SELECT DISTINCT user_id FROM raw_users WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM staged)
"""

EPISODES_NEVER_PLAYED_SQL = EVENT_CTES + """
SELECT DISTINCT episode_id FROM raw_episodes
WHERE episode_id IS NOT NULL AND episode_id NOT IN (SELECT episode_id FROM staged WHERE event_type = 'play')
"""

ORPHAN_FACT_EVENTS_SQL = EVENT_CTES + """
SELECT event_id, 'user' AS side, user_id AS missing_key FROM fact
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM raw_users WHERE user_id IS NOT NULL)
UNION ALL
SELECT event_id, 'episode' AS side, episode_id AS missing_key FROM fact
WHERE episode_id IS NOT NULL AND episode_id NOT IN (SELECT episode_id FROM raw_episodes WHERE episode_id IS NOT NULL)
"""

SOURCE_FRESHNESS_SQL = """
SELECT source_file_name, CAST(count(*) AS BIGINT) AS rows, max(source_file_loaded_at) AS last_loaded_at,
    CAST(floor((epoch_us(TIMESTAMPTZ '2024-05-01 00:00:00+00') - epoch_us(max(source_file_loaded_at))) / 1000000.0) AS BIGINT)
        AS age_seconds
FROM raw_event_files GROUP BY source_file_name
"""

REPLAYED_FILES_SQL = """
SELECT source_file_name, CAST(count(DISTINCT source_file_loaded_at) AS BIGINT) AS loads, CAST(count(*) AS BIGINT) AS rows,
    min(source_file_loaded_at) AS first_loaded_at, max(source_file_loaded_at) AS last_loaded_at
FROM raw_event_files GROUP BY source_file_name HAVING count(DISTINCT source_file_loaded_at) >= 2
"""

TOP_THREE_EPISODES_PER_PODCAST_SQL = EVENT_CTES + """
, ep_pod AS (SELECT DISTINCT episode_id, podcast_id FROM raw_episodes WHERE podcast_id IS NOT NULL),
ranked AS (
    SELECT p.podcast_id, CAST(row_number() OVER (PARTITION BY p.podcast_id ORDER BY e.completion_rate DESC, e.episode_id) AS INTEGER) AS rank,
        e.episode_id, e.unique_plays, e.unique_completions, e.completion_rate
    FROM engagement e JOIN ep_pod p USING (episode_id)
)
SELECT * FROM ranked WHERE rank <= 3
"""

USER_HISTORY_SQL = """
WITH picked_rows AS (
    SELECT user_id, extract_date,
        arg_min(struct_pack(s := signup_date, c := country),
                (signup_date IS NULL, signup_date, country IS NULL, country)) AS p
    FROM user_extracts GROUP BY user_id, extract_date
),
picked AS (SELECT user_id, extract_date, p.s AS signup_date, p.c AS country FROM picked_rows),
marked AS (
    SELECT *, lag(signup_date) OVER w AS p_signup, lag(country) OVER w AS p_country,
        row_number() OVER w AS n
    FROM picked WINDOW w AS (PARTITION BY user_id ORDER BY extract_date)
),
starts AS (
    SELECT user_id, signup_date, country, extract_date AS valid_from FROM marked
    WHERE n = 1 OR p_signup IS DISTINCT FROM signup_date OR p_country IS DISTINCT FROM country
)
SELECT user_id, signup_date, country, valid_from,
    lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to,
    lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) IS NULL AS is_current
FROM starts
"""

EPISODE_HISTORY_CTES = """
WITH picked_rows AS (
    SELECT episode_id, extract_date,
        arg_min(struct_pack(p := podcast_id, t := title, r := release_date, d := duration_seconds),
                (podcast_id IS NULL, podcast_id, title IS NULL, title, release_date IS NULL, release_date,
                 duration_seconds IS NULL, duration_seconds)) AS x
    FROM episode_extracts GROUP BY episode_id, extract_date
),
picked AS (
    SELECT episode_id, extract_date, x.p AS podcast_id, x.t AS title, x.r AS release_date, x.d AS duration_seconds
    FROM picked_rows
),
marked AS (
    SELECT *, lag(podcast_id) OVER w AS p1, lag(title) OVER w AS p2, lag(release_date) OVER w AS p3,
        lag(duration_seconds) OVER w AS p4, row_number() OVER w AS n
    FROM picked WINDOW w AS (PARTITION BY episode_id ORDER BY extract_date)
),
starts AS (
    SELECT episode_id, podcast_id, title, release_date, duration_seconds, extract_date AS valid_from FROM marked
    WHERE n = 1 OR p1 IS DISTINCT FROM podcast_id OR p2 IS DISTINCT FROM title
       OR p3 IS DISTINCT FROM release_date OR p4 IS DISTINCT FROM duration_seconds
),
history AS (
    SELECT episode_id, podcast_id, title, release_date, duration_seconds, valid_from,
        lead(valid_from) OVER (PARTITION BY episode_id ORDER BY valid_from) AS valid_to,
        lead(valid_from) OVER (PARTITION BY episode_id ORDER BY valid_from) IS NULL AS is_current
    FROM starts
)
"""

EPISODE_HISTORY_SQL = EPISODE_HISTORY_CTES + """
SELECT * FROM history
"""

EPISODE_TITLE_EDITS_SQL = EPISODE_HISTORY_CTES + """
, pairs AS (
    SELECT episode_id, valid_from AS changed_on, lag(title) OVER w AS old_title, title AS new_title,
        row_number() OVER w AS n
    FROM history WINDOW w AS (PARTITION BY episode_id ORDER BY valid_from)
)
SELECT episode_id, changed_on, old_title, new_title FROM pairs WHERE n > 1 AND old_title IS DISTINCT FROM new_title
"""

USER_COUNTRY_MOVES_SQL = "WITH user_history AS (" + USER_HISTORY_SQL + """),
pairs AS (
    SELECT user_id, valid_from AS changed_on, lag(country) OVER w AS old_country, country AS new_country,
        row_number() OVER w AS n
    FROM user_history WINDOW w AS (PARTITION BY user_id ORDER BY valid_from)
)
SELECT user_id, changed_on, old_country, new_country FROM pairs WHERE n > 1 AND old_country IS DISTINCT FROM new_country
"""

EVENTS_WITH_USER_AS_OF_SQL = EVENT_CTES + ", user_history AS (" + USER_HISTORY_SQL + """)
SELECT f.event_id, f.user_id, f.event_ts, h.country, h.signup_date, h.valid_from
FROM fact f LEFT JOIN user_history h
  ON h.user_id = f.user_id AND CAST(h.valid_from AS TIMESTAMP) <= f.event_ts
 AND (h.valid_to IS NULL OR CAST(h.valid_to AS TIMESTAMP) > f.event_ts)
"""

EVENTS_WITH_EPISODE_AS_OF_SQL = EVENT_CTES + ", episode_history AS (" + EPISODE_HISTORY_CTES.replace(
    "WITH picked_rows", "WITH picked_rows", 1) + " SELECT * FROM history" + """)
SELECT f.event_id, f.episode_id, f.event_ts, h.podcast_id, h.title, h.duration_seconds, h.valid_from
FROM fact f LEFT JOIN episode_history h
  ON h.episode_id = f.episode_id AND CAST(h.valid_from AS TIMESTAMP) <= f.event_ts
 AND (h.valid_to IS NULL OR CAST(h.valid_to AS TIMESTAMP) > f.event_ts)
"""

ENRICHED_EVENTS_SQL = EVENT_CTES + """
SELECT f.event_id, f.event_ts, f.user_id, f.episode_id, f.event_type, f.duration, u.country, u.signup_date,
    e.podcast_id, e.title, e.release_date, e.duration_seconds
FROM fact f LEFT JOIN raw_users u ON u.user_id = f.user_id LEFT JOIN raw_episodes e ON e.episode_id = f.episode_id
"""

CALENDAR_SQL = EVENT_CTES + """
, bounds AS (SELECT CAST(min(event_ts) AS DATE) AS lo, CAST(max(event_ts) AS DATE) AS hi FROM fact)
SELECT CAST(d AS DATE) AS date_day, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
    CAST(day(d) AS INTEGER) AS day_of_month, CAST(isodow(d) AS INTEGER) AS iso_weekday
FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)
WHERE lo IS NOT NULL
"""

LATE_EVENTS_SQL = EVENT_CTES + """
SELECT event_id, source_file_name, source_file_loaded_at, event_ts,
    CAST(floor((epoch_us(source_file_loaded_at) - epoch_us(event_ts)) / 1000000.0) AS BIGINT)
        AS lateness_seconds
FROM staged
WHERE floor((epoch_us(source_file_loaded_at) - epoch_us(event_ts)) / 1000000.0) > 86400
"""

FILE_LOAD_REPORT_SQL = EVENT_CTES + r"""
, per_line AS (
    SELECT l.source_file_name, l.source_file_loaded_at,
        CASE WHEN NOT regexp_matches(l.data, '\S') THEN 'blank'
             WHEN NOT json_valid(l.data) THEN 'dead'
             WHEN c.issue_type IS NULL THEN 'staged' ELSE 'quarantined' END AS kind
    FROM lines l LEFT JOIN classified c ON c.rid = l.rid
)
SELECT source_file_name, source_file_loaded_at, CAST(count(*) AS BIGINT) AS lines,
    CAST(count(*) FILTER (WHERE kind = 'blank') AS BIGINT) AS blank,
    CAST(count(*) FILTER (WHERE kind = 'dead') AS BIGINT) AS dead_letters,
    CAST(count(*) FILTER (WHERE kind = 'staged') AS BIGINT) AS staged,
    CAST(count(*) FILTER (WHERE kind = 'quarantined') AS BIGINT) AS quarantined
FROM per_line GROUP BY source_file_name, source_file_loaded_at
"""

DEDUPLICATED_SESSIONS_SQL = EVENT_CTES.replace("FROM staged\n),\nstarts", "FROM fact\n),\nstarts").replace("FROM staged s ASOF", "FROM fact s ASOF") + """
SELECT session_id, user_id, session_start, session_end, session_duration FROM sessions
"""

# The fact after appending the keys of loads from 2024-03-01 onward to the
# fact of earlier loads: earlier keys keep their earlier duration.
APPEND_FACT_SQL = EVENT_CTES + """
, first_fact AS (
    SELECT event_id, min(event_ts) AS event_ts, min(user_id) AS user_id, min(episode_id) AS episode_id,
        min(event_type) AS event_type, max(duration) AS duration
    FROM staged WHERE source_file_loaded_at < TIMESTAMPTZ '2024-03-01 00:00:00+00' GROUP BY event_id
),
later_fact AS (
    SELECT event_id, min(event_ts) AS event_ts, min(user_id) AS user_id, min(episode_id) AS episode_id,
        min(event_type) AS event_type, max(duration) AS duration
    FROM staged WHERE source_file_loaded_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00' GROUP BY event_id
)
SELECT * FROM first_fact
UNION ALL
SELECT * FROM later_fact WHERE event_id NOT IN (SELECT event_id FROM first_fact)
"""

# The 24 declared checks of one build over the raw tables.
CHECK_RESULTS_SQL = EVENT_CTES + """
, quarantined AS (SELECT issue_type FROM classified WHERE issue_type IS NOT NULL),
results AS (
    SELECT 'stage_events' AS "table", 'event_id' AS "column", 'not_null' AS "check", count(*) FILTER (WHERE event_id IS NULL) AS failures FROM staged
    UNION ALL SELECT 'stage_events', 'user_id', 'not_null', count(*) FILTER (WHERE user_id IS NULL) FROM staged
    UNION ALL SELECT 'stage_events', 'episode_id', 'not_null', count(*) FILTER (WHERE episode_id IS NULL) FROM staged
    UNION ALL SELECT 'stage_events', 'event_ts', 'not_null', count(*) FILTER (WHERE event_ts IS NULL) FROM staged
    UNION ALL SELECT 'stage_events', 'event_type', 'accepted_values',
        count(DISTINCT event_type) FILTER (WHERE event_type NOT IN ('play', 'pause', 'seek', 'complete')) FROM staged
    UNION ALL SELECT 'quarantine_events', 'issue_type', 'accepted_values',
        count(DISTINCT issue_type) FILTER (WHERE issue_type NOT IN ('missing_event_type', 'invalid_event_type',
            'missing_timestamp', 'malformed_timestamp', 'missing_user_id', 'missing_episode_id', 'other_issue'))
        FROM quarantined
    UNION ALL SELECT 'stage_users', 'user_id', 'not_null', count(*) FILTER (WHERE user_id IS NULL) FROM raw_users
    UNION ALL SELECT 'stage_episodes', 'episode_id', 'not_null', count(*) FILTER (WHERE episode_id IS NULL) FROM raw_episodes
    UNION ALL SELECT 'stage_episodes', 'podcast_id', 'not_null', count(*) FILTER (WHERE podcast_id IS NULL) FROM raw_episodes
    UNION ALL SELECT 'dim_episodes', 'Episode ID', 'unique', count(*) FROM (
        SELECT episode_id FROM raw_episodes WHERE episode_id IS NOT NULL GROUP BY episode_id HAVING count(*) > 1)
    UNION ALL SELECT 'dim_episodes', 'Episode ID', 'not_null', count(*) FILTER (WHERE episode_id IS NULL) FROM raw_episodes
    UNION ALL SELECT 'dim_episodes', 'Podcast ID', 'not_null', count(*) FILTER (WHERE podcast_id IS NULL) FROM raw_episodes
    UNION ALL SELECT 'dim_episodes', 'Duration (seconds)', 'not_null', count(*) FILTER (WHERE duration_seconds IS NULL) FROM raw_episodes
    UNION ALL SELECT 'dim_users', 'User ID', 'unique', count(*) FROM (
        SELECT user_id FROM raw_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)
    UNION ALL SELECT 'dim_users', 'User ID', 'not_null', count(*) FILTER (WHERE user_id IS NULL) FROM raw_users
    UNION ALL SELECT 'fact_events', 'Event ID', 'unique', count(*) FROM (
        SELECT event_id FROM fact WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1)
    UNION ALL SELECT 'fact_events', 'Event ID', 'not_null', count(*) FILTER (WHERE event_id IS NULL) FROM fact
    UNION ALL SELECT 'fact_events', 'Event Timestamp', 'not_null', count(*) FILTER (WHERE event_ts IS NULL) FROM fact
    UNION ALL SELECT 'fact_events', 'User ID', 'not_null', count(*) FILTER (WHERE user_id IS NULL) FROM fact
    UNION ALL SELECT 'fact_events', 'Episode ID', 'not_null', count(*) FILTER (WHERE episode_id IS NULL) FROM fact
    UNION ALL SELECT 'fact_events', 'Event Type', 'accepted_values',
        count(DISTINCT event_type) FILTER (WHERE event_type NOT IN ('play', 'pause', 'seek', 'complete')) FROM fact
    UNION ALL SELECT 'fact_events', 'Event Timestamp', 'accepted_range',
        count(*) FILTER (WHERE event_ts < TIMESTAMP '2024-01-01 00:00:00') FROM fact
    UNION ALL SELECT 'fact_events', 'User ID', 'relationships', count(*) FROM fact
        WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM raw_users WHERE user_id IS NOT NULL)
    UNION ALL SELECT 'fact_events', 'Episode ID', 'relationships', count(*) FROM fact
        WHERE episode_id IS NOT NULL AND episode_id NOT IN (SELECT episode_id FROM raw_episodes WHERE episode_id IS NOT NULL)
)
SELECT "table", "column", "check", CAST(failures AS BIGINT) AS failures,
    CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM results
"""

KPI_EXPORT_REPORT_SQL = EVENT_CTES + """
, metrics AS (SELECT user_id FROM sessions GROUP BY user_id)
SELECT 'mart_top_episodes' AS mart, 'episode_id,unique_plays,unique_completions,completion_rate' AS header,
    CAST(count(*) AS BIGINT) AS rows FROM engagement
UNION ALL
SELECT 'mart_user_session_metrics', 'user_id,avg_session_duration,sessions,first_session_date,last_session_date',
    CAST(count(*) AS BIGINT) FROM metrics
"""

RAW_RELOAD_COUNTS_SQL = r"""
SELECT 'raw_event_files' AS "table", CAST(count(*) AS BIGINT) AS rows FROM raw_event_files
WHERE regexp_matches(data, '\S') AND json_valid(data)
UNION ALL SELECT 'raw_users', CAST(count(*) AS BIGINT) FROM raw_users
UNION ALL SELECT 'raw_episodes', CAST(count(*) AS BIGINT) FROM raw_episodes
"""

LAUNCH_PLAYERS_SQL = EVENT_CTES + """
SELECT e.episode_id, e.release_date,
    count(DISTINCT s.user_id) FILTER (s.event_ts < e.release_date + INTERVAL '7 days') AS players_7_days,
    count(DISTINCT s.user_id) AS players_30_days
FROM (SELECT DISTINCT episode_id, release_date FROM raw_episodes WHERE release_date IS NOT NULL) e
LEFT JOIN staged s ON s.episode_id = e.episode_id AND s.event_type = 'play'
    AND s.event_ts >= e.release_date AND s.event_ts < e.release_date + INTERVAL '30 days'
GROUP BY e.episode_id, e.release_date
"""

AUDIENCE_OVERLAP_SQL = EVENT_CTES + """, audience AS (
    SELECT DISTINCT podcast_id, user_id FROM staged JOIN raw_episodes USING (episode_id)
    WHERE event_type = 'play' AND podcast_id IS NOT NULL
), totals AS (
    SELECT podcast_id, count(*) AS listeners FROM audience GROUP BY podcast_id
)
SELECT a.podcast_id AS podcast_a, b.podcast_id AS podcast_b, count(*) AS shared_listeners,
    any_value(x.listeners) AS listeners_a, any_value(y.listeners) AS listeners_b
FROM audience a JOIN audience b ON a.user_id = b.user_id AND a.podcast_id < b.podcast_id
JOIN totals x ON x.podcast_id = a.podcast_id JOIN totals y ON y.podcast_id = b.podcast_id
GROUP BY a.podcast_id, b.podcast_id
"""

PODCAST_UNLOAD_SQL = EVENT_CTES + """
SELECT p.podcast_id, e.* FROM engagement e
JOIN (SELECT DISTINCT episode_id, podcast_id FROM raw_episodes WHERE podcast_id IS NOT NULL) p USING (episode_id)
"""

LOAD_VOLUME_SQL = EVENT_CTES + r"""
, loaded AS (
    SELECT 'lines' AS metric, CAST(source_file_loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_date FROM raw_event_files
    UNION ALL
    SELECT 'quarantined', CAST(source_file_loaded_at AT TIME ZONE 'UTC' AS DATE) FROM classified WHERE issue_type IS NOT NULL
),
days AS (
    SELECT metric, CAST(unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY)) AS DATE) AS load_date
    FROM (SELECT load_date FROM loaded), (VALUES ('lines'), ('quarantined')) m(metric) GROUP BY metric
),
daily AS (
    SELECT d.metric, d.load_date, count(l.load_date) AS value
    FROM days d LEFT JOIN loaded l ON l.metric = d.metric AND l.load_date = d.load_date GROUP BY d.metric, d.load_date
),
judged AS (
    SELECT d.metric, d.load_date, d.value, CASE WHEN count(e.value) = 14 THEN avg(e.value) END AS expected,
        CASE WHEN count(e.value) = 14 THEN stddev_samp(e.value) END AS deviation
    FROM daily d LEFT JOIN daily e ON e.metric = d.metric AND e.load_date BETWEEN d.load_date - 14 AND d.load_date - 1
    GROUP BY d.metric, d.load_date, d.value
)
SELECT *, coalesce(abs(value - expected) > 3 * deviation, false) AS anomaly FROM judged
"""

SEEK_HOTSPOTS_SQL = EVENT_CTES + r"""
, targets AS (
    SELECT l.rid, max_by(struct_pack(t := CASE WHEN j.type = 'VARCHAR' THEN json_extract_string(j.value, '$')
                                               ELSE CAST(j.value AS VARCHAR) END), j.id).t AS seek_to
    FROM json_lines l, json_each(l.data) j WHERE json_type(l.data) = 'OBJECT' AND j.key = 'seek_to' GROUP BY l.rid
)
SELECT c.episode_id, CAST(CAST(t.seek_to AS INTEGER) // 60 AS INTEGER) AS "minute", count(DISTINCT c.user_id) AS listeners
FROM classified c JOIN targets t ON c.rid = t.rid
WHERE c.issue_type IS NULL AND c.event_type = 'seek' AND regexp_full_match(t.seek_to, '[0-9]+') AND try_cast(t.seek_to AS INTEGER) IS NOT NULL
GROUP BY 1, 2
"""

# Every row of four models, as text, over the loads that a condition selects.
_MODEL_ROWS = EVENT_CTES.replace("    FROM raw_event_files\n", "    FROM raw_event_files WHERE {loads}\n").replace("{4}", "{{4}}").replace(
    "{2}", "{{2}}") + r"""
, metrics AS (
    SELECT user_id, avg(session_duration) AS mean, count(*) AS n, CAST(min(session_start) AS DATE) AS f, CAST(max(session_end) AS DATE) AS l
    FROM sessions GROUP BY user_id
)
SELECT 'fact_events' AS model, event_id AS row_key, CAST(fact AS VARCHAR) AS content FROM fact
UNION ALL SELECT 'user_sessions', session_id, CAST(sessions AS VARCHAR) FROM sessions
UNION ALL SELECT 'episode_engagement', episode_id, CAST(engagement AS VARCHAR) FROM engagement
UNION ALL SELECT 'user_session_metrics', user_id, CAST(metrics AS VARCHAR) FROM metrics
"""

CHANGED_MODEL_ROWS_SQL = f"""
SELECT coalesce(a.model, b.model) AS model, coalesce(a.row_key, b.row_key) AS row_key,
    CASE WHEN b.row_key IS NULL THEN 'added' WHEN a.row_key IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM ({_MODEL_ROWS.format(loads="true")}) a
FULL JOIN ({_MODEL_ROWS.format(loads="source_file_loaded_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'")}) b ON a.model = b.model AND a.row_key = b.row_key
WHERE a.content IS DISTINCT FROM b.content
"""
