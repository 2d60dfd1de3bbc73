"""DuckDB SQL stating what the jobs return, over the tables registered as
views under their own names.  Tests run these next to the Spark jobs; the
SQL is written for clarity, not speed (global windows, no hot-key care).
"""

# Valid readings: lines split at every comma, fields stripped of spaces and
# tabs, timestamp a whole number in 0..9999999999, temperature a decimal or
# exponent numeral, NaN or Infinity.  `reason` is the first rejection reason.
CLASSIFIED_MESSAGES_SQL = r"""
WITH fields AS (
  SELECT seq, arrived_at, line, string_split(line, ',') AS parts FROM sensor_feed
), stripped AS (
  SELECT seq, arrived_at, line, len(parts) AS n_fields,
         trim(parts[1], ' ' || chr(9)) AS id_text,
         trim(parts[2], ' ' || chr(9)) AS ts_text,
         trim(parts[3], ' ' || chr(9)) AS temp_text
  FROM fields
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts_text, '[+-]?[0-9]+') THEN TRY_CAST(ts_text AS BIGINT) END AS ts_value,
    CASE WHEN regexp_full_match(temp_text,
         '[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)')
         THEN TRY_CAST(temp_text AS DOUBLE) END AS temp_value
  FROM stripped
)
SELECT seq, arrived_at, line,
  CASE WHEN line IS NULL THEN 'null_line'
       WHEN n_fields < 3 THEN 'too_few_fields'
       WHEN ts_value IS NULL OR ts_value < 0 OR ts_value > 9999999999 THEN 'bad_timestamp'
       WHEN temp_value IS NULL THEN 'bad_temperature'
  END AS reason,
  id_text AS id, ts_value AS "timestamp", temp_value AS temperature
FROM typed
"""

READINGS_SQL = f"""
SELECT seq, arrived_at, id, "timestamp", temperature
FROM ({CLASSIFIED_MESSAGES_SQL}) WHERE reason IS NULL
"""

# Double.toString for the magnitudes readings take: plain decimals in
# [1e-3, 1e7), NaN and Infinity spelled out.
JVM_TEXT = ("CASE WHEN isnan({x}) THEN 'NaN' WHEN {x} = 'Infinity'::DOUBLE THEN 'Infinity' "
            "WHEN {x} = '-Infinity'::DOUBLE THEN '-Infinity' ELSE CAST({x} AS VARCHAR) END")

BAD_LINES_SQL = f"SELECT seq, arrived_at, line, reason FROM ({CLASSIFIED_MESSAGES_SQL}) WHERE reason IS NOT NULL"

PROJECTED_READINGS_SQL = f"SELECT seq, id, temperature FROM ({READINGS_SQL})"

READINGS_WITH_PREFIX_SQL = (f"SELECT seq, id, \"timestamp\", temperature FROM ({READINGS_SQL}) "
                            "WHERE starts_with(id, 'sensor_1')")

FILTER_LABELLED_READINGS_SQL = (f"SELECT 'filter' AS label, seq, id, \"timestamp\", temperature "
                                f"FROM ({READINGS_SQL}) WHERE starts_with(id, 'sensor_')")

DATA_LABELLED_READINGS_SQL = (f"SELECT 'data' AS label, seq, id, \"timestamp\", temperature "
                              f"FROM ({READINGS_SQL})")

SENSOR_6_READINGS_SQL = f"SELECT seq, id, temperature FROM ({READINGS_SQL}) WHERE id = 'sensor_6'"

HIGH = "(NOT isnan(temperature) AND temperature > 30)"
FREEZING = "(NOT isnan(temperature) AND temperature < 32.0)"

TAGGED_READINGS_SQL = (f"SELECT seq, id, \"timestamp\", temperature, "
                       f"CASE WHEN {HIGH} THEN ['high'] ELSE ['low'] END AS tags FROM ({READINGS_SQL})")

HIGH_READINGS_SQL = f"SELECT seq, id, \"timestamp\", temperature FROM ({READINGS_SQL}) WHERE {HIGH}"

CO_MAPPED_WARNINGS_SQL = (f"SELECT seq, id, CASE WHEN {HIGH} THEN temperature END AS temperature, "
                          f"CASE WHEN {HIGH} THEN 'high temperature warning' ELSE 'healthy' END AS status "
                          f"FROM ({READINGS_SQL})")

UNION_OF_BRANCHES_SQL = (
    f"SELECT seq, CASE WHEN {HIGH} THEN 'high' ELSE 'low' END AS branch, id, \"timestamp\", temperature "
    f"FROM ({READINGS_SQL}) UNION ALL "
    f"SELECT seq, 'all' AS branch, id, \"timestamp\", temperature FROM ({READINGS_SQL})")

FREEZING_ROUTES_SQL = (
    f"SELECT seq, id, CASE WHEN {FREEZING} THEN NULL ELSE temperature END AS temperature, "
    f"CASE WHEN {FREEZING} THEN 'freezing' ELSE 'healthy' END AS status, "
    f"CASE WHEN {FREEZING} THEN 'freezing-warning' ELSE 'main' END AS output FROM ({READINGS_SQL})")

CONSTANT_ZERO_MAP_SQL = f"SELECT seq, 0::INTEGER AS value FROM ({READINGS_SQL})"

READING_TEXTS_SQL = (f"SELECT seq, 'SensorReading(' || id || ',' || CAST(\"timestamp\" AS VARCHAR) || ',' "
                     f"|| {JVM_TEXT.format(x='temperature')} || ')' AS value FROM ({READINGS_SQL})")

READING_DOCUMENTS_SQL = (f"SELECT id AS sensor_id, {JVM_TEXT.format(x='temperature')} AS temperature, "
                         f"CAST(\"timestamp\" AS VARCHAR) AS ts FROM ({READINGS_SQL})")

READING_DOCUMENTS_BY_SEQ_SQL = (
    f"SELECT DISTINCT CAST(seq AS VARCHAR) AS doc_id, id AS sensor_id, "
    f"{JVM_TEXT.format(x='temperature')} AS temperature, CAST(\"timestamp\" AS VARCHAR) AS ts "
    f"FROM ({READINGS_SQL})")

NUMBERED_READINGS_SQL = (f"SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS n "
                         f"FROM ({READINGS_SQL})")

ROLLING_REDUCE_SQL = f"""
SELECT id, n, seq,
  CASE WHEN n = 1 THEN "timestamp"
       ELSE first_value("timestamp") OVER (PARTITION BY id ORDER BY n) + n - 1 END AS "timestamp",
  CASE WHEN n = 1 THEN temperature ELSE temperature + 10 END AS temperature
FROM ({NUMBERED_READINGS_SQL})
"""

ROLLING_MAX_SQL = f"""
SELECT id, n, seq, first_value("timestamp") OVER (PARTITION BY id ORDER BY n) AS "timestamp",
  max(temperature) OVER (PARTITION BY id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS temperature
FROM ({NUMBERED_READINGS_SQL})
"""

PREVIOUS_TEMPERATURES_SQL = (f"SELECT *, lag(temperature) OVER (PARTITION BY id ORDER BY n) AS previous "
                             f"FROM ({NUMBERED_READINGS_SQL})")

JUMP_ALERTS_SQL = f"""
SELECT seq, id, previous, temperature, 'change too much' AS message
FROM ({PREVIOUS_TEMPERATURES_SQL})
WHERE previous IS NOT NULL AND NOT isnan(abs(temperature - previous)) AND abs(temperature - previous) > 10.0
"""

INCLUSIVE_JUMP_ALERTS_SQL = f"""
SELECT seq, id, temperature, coalesce(previous, 0.0) AS previous, 'change too much' AS message
FROM ({PREVIOUS_TEMPERATURES_SQL})
WHERE NOT isnan(abs(temperature - coalesce(previous, 0.0)))
  AND abs(temperature - coalesce(previous, 0.0)) >= 10.0
"""

SENSOR_SUMMARY_SQL = f"""
SELECT id, count(*)::BIGINT AS readings,
  count(*) FILTER (WHERE {HIGH})::BIGINT AS high,
  count(*) FILTER (WHERE {FREEZING})::BIGINT AS freezing,
  count(*) FILTER (WHERE previous IS NOT NULL AND NOT isnan(abs(temperature - previous))
                   AND abs(temperature - previous) > 10.0)::BIGINT AS jumps,
  min(temperature) FILTER (WHERE NOT isnan(temperature)) AS min_temperature,
  max(temperature) FILTER (WHERE NOT isnan(temperature)) AS max_temperature
FROM ({PREVIOUS_TEMPERATURES_SQL}) GROUP BY id
"""

WINDOW_COLDEST_SQL = f"""
SELECT id, window_start, window_start + 15 AS window_end, seq, "timestamp", temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY id, window_start ORDER BY temperature, seq) AS r
  FROM (SELECT *, ("timestamp" // 15) * 15 AS window_start FROM ({READINGS_SQL}))
) WHERE r = 1
"""

WINDOW_REDUCE_SQL = f"""
SELECT id, window_start, window_start + 15 AS window_end, arg_max("timestamp", seq) AS "timestamp",
  CASE WHEN bool_or(isnan(temperature)) THEN 'NaN'::DOUBLE ELSE min(temperature) END AS temperature
FROM (SELECT *, ("timestamp" // 15) * 15 AS window_start FROM ({READINGS_SQL}))
GROUP BY id, window_start
"""

COUNT_WINDOW_COLDEST_SQL = f"""
SELECT id, group_no, seq, "timestamp", temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY id, group_no ORDER BY temperature, n) AS r,
            count(*) OVER (PARTITION BY id, group_no) AS size
  FROM (SELECT *, (n - 1) // 2 AS group_no FROM ({NUMBERED_READINGS_SQL}))
) WHERE r = 1 AND size = 2
"""

ARRIVAL_WINDOW_COLDEST_SQL = f"""
SELECT id, window_start, window_start + INTERVAL 15 SECOND AS window_end, seq, "timestamp", temperature
FROM (
  SELECT *, row_number() OVER (PARTITION BY id, window_start ORDER BY temperature, seq) AS r
  FROM (SELECT *, make_timestamp((epoch_us(arrived_at) // 15000000) * 15000000) AS window_start
        FROM ({READINGS_SQL}))
) WHERE r = 1
"""


def _stamped(advance: str, delay: int) -> str:
    return f"""
SELECT seq, copy, id, "timestamp", temperature, watermark, window_end,
  CASE WHEN watermark IS NULL OR watermark < window_end THEN 'on_time'
       WHEN watermark < window_end + 10 THEN 'late' ELSE 'too_late' END AS status
FROM (
  SELECT *, ("timestamp" // 15) * 15 + 15 AS window_end,
    max({advance}) OVER (ORDER BY seq, copy ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay}
      AS watermark
  FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY seq)::INTEGER AS copy FROM ({READINGS_SQL}))
)
"""


STAMPED_READINGS_SQL = _stamped('"timestamp"', 1)
MARKER_STAMPED_READINGS_SQL = _stamped("CASE WHEN id = 'sensor_1' THEN \"timestamp\" END", 0)

BOUNDED_WATERMARK_SQL = f'SELECT seq, copy, id, "timestamp", watermark, status FROM ({STAMPED_READINGS_SQL})'
MARKER_WATERMARK_SQL = f'SELECT seq, copy, id, "timestamp", watermark, status FROM ({MARKER_STAMPED_READINGS_SQL})'

TOO_LATE_READINGS_SQL = (f'SELECT seq, id, "timestamp", temperature FROM ({STAMPED_READINGS_SQL}) '
                         "WHERE status = 'too_late'")

LATENESS_COUNTS_SQL = f"""
SELECT id, count(*) FILTER (WHERE status = 'on_time')::BIGINT AS on_time,
  count(*) FILTER (WHERE status = 'late')::BIGINT AS late,
  count(*) FILTER (WHERE status = 'too_late')::BIGINT AS too_late
FROM ({STAMPED_READINGS_SQL}) GROUP BY id
"""

# Window firings: one on-time firing over all on-time rows, then one per
# late row over the on-time rows and the late rows up to it.
WINDOW_FIRINGS_SQL = f"""
WITH accepted AS (
  SELECT *, window_end - 15 AS window_start, CASE WHEN status = 'late' THEN 1 ELSE 0 END AS late
  FROM ({STAMPED_READINGS_SQL}) WHERE status <> 'too_late'
), ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY id, window_start ORDER BY late, seq, copy) AS k,
    sum(1 - late) OVER (PARTITION BY id, window_start) AS on_count
  FROM accepted
), firing_rows AS (
  SELECT id, window_start, window_end, k, on_count, late FROM ranked
  WHERE (late = 0 AND k = on_count) OR late = 1
), best AS (
  SELECT f.id, f.window_start, f.window_end,
    CAST(CASE WHEN f.late = 0 THEN 1 ELSE (CASE WHEN f.on_count > 0 THEN 1 ELSE 0 END) + f.k - f.on_count END
         AS INTEGER) AS firing,
    r."timestamp", r.temperature, r.seq,
    row_number() OVER (PARTITION BY f.id, f.window_start, f.k ORDER BY r.temperature, r.seq) AS pick
  FROM firing_rows f JOIN ranked r ON r.id = f.id AND r.window_start = f.window_start AND r.k <= f.k
)
SELECT id, window_start, window_end, firing, "timestamp", temperature, seq FROM best WHERE pick = 1
"""

STREAM_WINDOW_COLDEST_SQL = f"""
SELECT id, window_start, window_start + 15 AS window_end, seq, "timestamp", temperature FROM (
  SELECT *, window_end - 15 AS window_start,
    row_number() OVER (PARTITION BY id, window_end ORDER BY temperature, seq) AS r
  FROM ({STAMPED_READINGS_SQL}) WHERE status = 'on_time'
) WHERE r = 1
"""

LATEST_PER_ID_SQL = f"""
SELECT id, arg_max("timestamp", seq) AS "timestamp", arg_max(temperature, seq) AS temperature
FROM ({READINGS_SQL}) GROUP BY id
"""

UPSERTED_TEMPERATURE_TABLE_SQL = f"""
WITH latest AS ({LATEST_PER_ID_SQL})
SELECT s.id, CASE WHEN l.id IS NULL THEN s."timestamp" ELSE l."timestamp" END AS "timestamp",
  CASE WHEN l.id IS NULL THEN s.temperature ELSE l.temperature END AS temperature
FROM temperature_store s LEFT JOIN latest l ON s.id = l.id
UNION ALL
SELECT l.id, l."timestamp", l.temperature FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM temperature_store s WHERE s.id = l.id)
"""

LATEST_TEMPERATURE_HASH_SQL = f"""
WITH entries AS (
  SELECT id AS field, arg_max({JVM_TEXT.format(x='temperature')}, seq) AS value
  FROM ({READINGS_SQL}) GROUP BY id
)
SELECT field, value FROM entries
UNION ALL SELECT field, value FROM hash_store h WHERE NOT EXISTS (SELECT 1 FROM entries e WHERE e.field = h.field)
"""

TEMPERATURE_KEYED_HASH_SQL = f"""
WITH entries AS (
  SELECT {JVM_TEXT.format(x='temperature')} AS field, arg_max(id, seq) AS value
  FROM ({READINGS_SQL}) GROUP BY 1
)
SELECT field, value FROM entries
UNION ALL SELECT field, value FROM hash_store h WHERE NOT EXISTS (SELECT 1 FROM entries e WHERE e.field = h.field)
"""

HOURLY_INGEST_QUALITY_SQL = f"""
SELECT date_trunc('hour', arrived_at) AS hour_start,
  count(*) FILTER (WHERE reason IS NULL)::BIGINT AS valid,
  count(*) FILTER (WHERE reason = 'null_line')::BIGINT AS null_line,
  count(*) FILTER (WHERE reason = 'too_few_fields')::BIGINT AS too_few_fields,
  count(*) FILTER (WHERE reason = 'bad_timestamp')::BIGINT AS bad_timestamp,
  count(*) FILTER (WHERE reason = 'bad_temperature')::BIGINT AS bad_temperature
FROM ({CLASSIFIED_MESSAGES_SQL}) GROUP BY 1
"""


def _tokens(pattern: str) -> str:
    # Split at every match; keep a leading empty token, drop trailing ones;
    # a line without a match is one token.
    return f"""
SELECT line_id, pos - 1 AS position, parts[pos] AS word FROM (
  SELECT line_id, parts, generate_subscripts(parts, 1) AS pos FROM (
    SELECT line_id, CASE WHEN len(raw) = 1 THEN raw
      ELSE raw[1:(CASE WHEN list_position(list_reverse(list_transform(raw, lambda t: t <> '')), true) IS NULL
                       THEN 0
                       ELSE len(raw) - list_position(list_reverse(list_transform(raw, lambda t: t <> '')), true) + 1
                  END)] END AS parts
    FROM (SELECT line_id, regexp_split_to_array(line, '{pattern}') AS raw FROM text_lines)
  )
)
"""


TOKENS_SQL = _tokens(r"\W+")
W_TOKENS_SQL = _tokens("W+")

TOKEN_POSITIONS_SQL = f"SELECT line_id, position::INTEGER AS position, word FROM ({TOKENS_SQL})"

WORD_COUNTS_SQL = f"SELECT word, count(*)::BIGINT AS count FROM ({TOKENS_SQL}) GROUP BY word"
W_WORD_COUNTS_SQL = f"SELECT word, count(*)::BIGINT AS count FROM ({W_TOKENS_SQL}) GROUP BY word"
NON_EMPTY_WORD_COUNTS_SQL = (f"SELECT word, count(*)::BIGINT AS count FROM ({TOKENS_SQL}) "
                             "WHERE word <> '' GROUP BY word")
WORD_COUNT_LINES_SQL = f"SELECT '(' || word || ',' || CAST(count AS VARCHAR) || ')' AS value FROM ({WORD_COUNTS_SQL})"

TOP_100_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, word)::INTEGER AS rank, word, count
FROM ({NON_EMPTY_WORD_COUNTS_SQL}) ORDER BY count DESC, word LIMIT 100
"""

RUNNING_WORD_COUNTS_SQL = f"""
SELECT line_id, position::INTEGER AS position, word,
  row_number() OVER (PARTITION BY word ORDER BY line_id, position)::BIGINT AS count
FROM ({TOKENS_SQL}) WHERE word <> ''
"""

WORD_INDEX_SQL = f"""
SELECT word, path, count(*)::BIGINT AS count, list_sort(list(DISTINCT line_no)) AS lines
FROM ({TOKENS_SQL}) JOIN text_lines USING (line_id) WHERE word <> '' GROUP BY word, path
"""

FREEZING_EPISODES_SQL = f"""
WITH numbered AS (
  SELECT *, {FREEZING} AS cold, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM ({READINGS_SQL})
), runs AS (
  SELECT *, sum(CASE WHEN cold THEN 0 ELSE 1 END) OVER (PARTITION BY id ORDER BY n) AS healthy_before FROM numbered
), episodes AS (
  SELECT id, min(seq) AS first_seq, max(seq) AS last_seq, arg_min(arrived_at, n) AS started_at,
    count(*)::BIGINT AS readings, min(temperature) AS min_temperature, max(n) AS last_n
  FROM runs WHERE cold GROUP BY id, healthy_before
)
SELECT e.id, first_seq, last_seq, started_at, r.arrived_at AS recovered_at, readings, min_temperature
FROM episodes e LEFT JOIN numbered r ON r.id = e.id AND r.n = e.last_n + 1
"""

REPORTING_SESSIONS_SQL = f"""
WITH steps AS (
  SELECT id, "timestamp" AS t, "timestamp" - lag("timestamp") OVER (PARTITION BY id ORDER BY "timestamp") AS silence
  FROM ({READINGS_SQL})
), numbered AS (
  SELECT *, sum(CASE WHEN silence IS NULL OR silence > 900 THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY t) AS session
  FROM steps
)
SELECT id, min(t) AS session_start, max(t) AS session_end, count(*)::BIGINT AS readings,
  max(silence) FILTER (WHERE silence > 900) AS silence_before
FROM numbered GROUP BY id, session
"""

DISTINCT_READINGS_SQL = f"""
SELECT DATE '1970-01-01' + CAST("timestamp" // 86400 AS INTEGER) AS event_day, id, "timestamp", temperature,
  min(seq) AS first_seq, arg_min(arrived_at, seq) AS first_arrived_at, count(*)::BIGINT AS deliveries
FROM (SELECT seq, arrived_at, id, "timestamp", temperature + 0.0 AS temperature FROM ({READINGS_SQL}))
GROUP BY id, "timestamp", temperature
"""

STORE_AUDIT_SQL = f"""
WITH latest AS ({LATEST_PER_ID_SQL}), ids AS (
  SELECT id FROM latest UNION SELECT id FROM temperature_store UNION SELECT field FROM hash_store
), joined AS (
  SELECT i.id, l."timestamp" AS last_timestamp, l.temperature AS last_temperature,
    (SELECT count(*) FROM temperature_store s WHERE s.id = i.id) AS table_rows,
    (SELECT count(*) FROM temperature_store s
     WHERE s.id = i.id AND s."timestamp" = l."timestamp" AND s.temperature = l.temperature) AS right_rows,
    h.field, h.value
  FROM ids i LEFT JOIN latest l ON l.id = i.id LEFT JOIN hash_store h ON h.field = i.id
)
SELECT id, last_timestamp, last_temperature, table_rows::BIGINT AS table_rows,
  CASE WHEN last_timestamp IS NULL THEN 'no_reading' WHEN table_rows = 0 THEN 'missing'
       WHEN right_rows = table_rows THEN 'current' ELSE 'stale' END AS table_state,
  CASE WHEN last_timestamp IS NULL THEN 'no_reading' WHEN field IS NULL THEN 'missing'
       WHEN value = {JVM_TEXT.format(x='last_temperature')} THEN 'current' ELSE 'stale' END AS hash_state
FROM joined WHERE id IS NOT NULL
"""

WINDOW_CORRECTIONS_SQL = f"""
SELECT * FROM (
  SELECT id, window_end - 15 AS window_start, window_end,
    min(temperature) FILTER (WHERE status <> 'too_late') AS live_temperature,
    min(temperature) AS corrected_temperature, count(*) FILTER (WHERE status = 'too_late')::BIGINT AS too_late
  FROM ({STAMPED_READINGS_SQL}) GROUP BY id, window_end
) WHERE live_temperature IS DISTINCT FROM corrected_temperature
"""

TOPIC_READINGS_SQL = f"""
WITH sensor_feed AS (
  SELECT {{'message_id': message_id, 'partition': "partition", 'offset': "offset"}} AS seq,
         published_at AS arrived_at, value AS line
  FROM sensor_topic
)
SELECT seq.message_id AS message_id, seq."partition" AS "partition", seq."offset" AS "offset", id, "timestamp", temperature
FROM ({READINGS_SQL})
"""

TOPIC_ALERTS_SQL = f"""
WITH starts AS (
  SELECT "partition", CASE WHEN any_value(next_offset) >= min("offset") THEN any_value(next_offset)
                           ELSE max("offset") + 1 END AS start
  FROM sensor_topic LEFT JOIN group_offsets USING ("partition") GROUP BY "partition"
), walked AS (
  SELECT *, lag(temperature) OVER (PARTITION BY "partition", id ORDER BY "offset", message_id) AS previous
  FROM ({TOPIC_READINGS_SQL})
)
SELECT message_id, "partition", "offset", id, previous, temperature, 'change too much' AS message
FROM walked JOIN starts USING ("partition")
WHERE "offset" >= start AND NOT isnan(temperature - previous) AND abs(temperature - previous) > 10
"""

TOPIC_WINDOWS_SQL = f"""
WITH stamped AS (
  SELECT *, "timestamp" // 15 * 15 AS window_start, max("timestamp") OVER (
    PARTITION BY "partition" ORDER BY "offset" RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS watermark
  FROM ({TOPIC_READINGS_SQL})
), judged AS (SELECT *, coalesce(watermark >= window_start + 25, false) AS late FROM stamped)
SELECT id, window_start, window_start + 15 AS window_end, min(temperature) FILTER (WHERE NOT late) AS temperature,
  count(*) FILTER (WHERE NOT late)::BIGINT AS readings, count(*) FILTER (WHERE late)::BIGINT AS too_late
FROM judged GROUP BY id, window_start
"""

TEMPERATURE_ROLLUPS_SQL = f"""
SELECT id, grain, to_timestamp("timestamp" // seconds * seconds) AS period_start, count(*)::BIGINT AS readings,
  min(temperature) AS min_temperature, max(temperature) AS max_temperature,
  round(sum(temperature) / count(*), 6) AS mean_temperature
FROM (SELECT DISTINCT id, "timestamp", temperature + 0.0 AS temperature FROM ({READINGS_SQL}) WHERE isfinite(temperature)),
  (VALUES ('minute', 60), ('hour', 3600), ('day', 86400)) AS grains (grain, seconds)
GROUP BY id, grain, seconds, "timestamp" // seconds
"""

TEMPERATURE_SPIKES_SQL = f"""
WITH placed AS (
  SELECT id, "timestamp", temperature, count(*) OVER w AS n,
    quantile_disc(temperature, 0.5) OVER w AS typical
  FROM (SELECT DISTINCT id, "timestamp", temperature + 0.0 AS temperature FROM ({READINGS_SQL}) WHERE NOT isnan(temperature))
  WINDOW w AS (PARTITION BY id, "timestamp" // 900)
)
SELECT id, "timestamp", temperature, typical FROM placed
WHERE n >= 3 AND temperature <> typical AND abs(temperature - typical) > 10
"""

FLEET_STATUS_SQL = f"""
WITH readings AS ({READINGS_SQL}), minutes AS (
  SELECT unnest(generate_series(date_trunc('minute', min(arrived_at)), max(arrived_at), INTERVAL 1 MINUTE)) AS minute_start
  FROM readings
), per_minute AS (
  SELECT id, date_trunc('minute', arrived_at) AS minute, arg_max(temperature, seq) AS temperature, max(arrived_at) AS arrived_at
  FROM readings GROUP BY ALL
), latest AS (
  SELECT minute_start, id, arg_max(temperature, minute) AS temperature, max(arrived_at) AS arrived_at
  FROM minutes JOIN per_minute ON minute <= minute_start GROUP BY minute_start, id
)
SELECT minute_start, count(*)::BIGINT AS sensors,
  count(*) FILTER (WHERE temperature > 30 AND NOT isnan(temperature))::BIGINT AS high,
  count(*) FILTER (WHERE temperature < 32)::BIGINT AS freezing,
  count(*) FILTER (WHERE minute_start + INTERVAL 1 MINUTE - arrived_at > INTERVAL 900 SECONDS)::BIGINT AS silent
FROM latest GROUP BY minute_start
"""

FILE_KEYWORDS_SQL = f"""
WITH counts AS (
  SELECT path, word, count(*)::BIGINT AS count FROM ({TOKENS_SQL}) JOIN text_lines USING (line_id)
  WHERE word <> '' GROUP BY path, word
), scored AS (
  SELECT *, round(count * ln((SELECT count(DISTINCT path) FROM text_lines) / files), 6) AS score
  FROM (SELECT *, count(*) OVER (PARTITION BY word)::BIGINT AS files FROM counts)
)
SELECT path, row_number() OVER (PARTITION BY path ORDER BY score DESC, word)::INTEGER AS rank, word, count, files, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""

LANDED_LINES_SQL = "SELECT row_number() OVER (ORDER BY line_id)::BIGINT AS number, line FROM text_lines"

ORACLE_SQL = {
    "topic_alert_job": TOPIC_ALERTS_SQL,
    "topic_window_min_job": TOPIC_WINDOWS_SQL,
    "socket_landing_job": LANDED_LINES_SQL,
    "sensor_rollup_job": TEMPERATURE_ROLLUPS_SQL,
    "temperature_spikes": TEMPERATURE_SPIKES_SQL,
    "fleet_status_job": FLEET_STATUS_SQL,
    "file_keywords": FILE_KEYWORDS_SQL,
    "bad_line_report": BAD_LINES_SQL,
    "sensor_feed_ingest": READINGS_SQL,
    "resumable_feed_ingest": READINGS_SQL,
    "project_id_temperature": PROJECTED_READINGS_SQL,
    "filter_id_prefix": READINGS_WITH_PREFIX_SQL,
    "transform_prefix_filter_job": FILTER_LABELLED_READINGS_SQL,
    "labelled_print": DATA_LABELLED_READINGS_SQL,
    "table_api_sensor_filter": SENSOR_6_READINGS_SQL,
    "tag_high_low": TAGGED_READINGS_SQL,
    "select_tagged": HIGH_READINGS_SQL,
    "co_map_warnings": CO_MAPPED_WARNINGS_SQL,
    "union_tagged_streams": UNION_OF_BRANCHES_SQL,
    "freezing_monitor": FREEZING_ROUTES_SQL,
    "stream_freezing_monitor": FREEZING_ROUTES_SQL,
    "map_with_setup": CONSTANT_ZERO_MAP_SQL,
    "kafka_reading_relay": READING_TEXTS_SQL,
    "kafka_relay_resumable": READING_TEXTS_SQL,
    "es_reading_index": READING_DOCUMENTS_SQL,
    "resumable_index_load": READING_DOCUMENTS_BY_SEQ_SQL,
    "rolling_reduce": ROLLING_REDUCE_SQL,
    "stream_rolling_reduce": ROLLING_REDUCE_SQL,
    "rolling_max": ROLLING_MAX_SQL,
    "stream_rolling_max": ROLLING_MAX_SQL,
    "sensor_alert_job": JUMP_ALERTS_SQL,
    "jump_alerts_inclusive": INCLUSIVE_JUMP_ALERTS_SQL,
    "stream_jump_alerts_inclusive": INCLUSIVE_JUMP_ALERTS_SQL,
    "sensor_alert_summary": SENSOR_SUMMARY_SQL,
    "stream_sensor_alert_summary": SENSOR_SUMMARY_SQL,
    "freezing_episodes": FREEZING_EPISODES_SQL,
    "reporting_sessions": REPORTING_SESSIONS_SQL,
    "reading_archive_job": DISTINCT_READINGS_SQL,
    "store_audit_job": STORE_AUDIT_SQL,
    "window_correction_job": WINDOW_CORRECTIONS_SQL,
    "word_index_job": WORD_INDEX_SQL,
    "window_min_by": WINDOW_COLDEST_SQL,
    "window_reduce": WINDOW_REDUCE_SQL,
    "count_window_min_by": COUNT_WINDOW_COLDEST_SQL,
    "stream_count_window_min_by": COUNT_WINDOW_COLDEST_SQL,
    "arrival_window_min_job": ARRIVAL_WINDOW_COLDEST_SQL,
    "bounded_watermark": BOUNDED_WATERMARK_SQL,
    "marker_watermark": MARKER_WATERMARK_SQL,
    "too_late_rows": TOO_LATE_READINGS_SQL,
    "late_data_report": LATENESS_COUNTS_SQL,
    "event_window_min_job": WINDOW_FIRINGS_SQL,
    "stream_window_min_by": STREAM_WINDOW_COLDEST_SQL,
    "jdbc_temperature_upsert": UPSERTED_TEMPERATURE_TABLE_SQL,
    "stream_jdbc_upsert": UPSERTED_TEMPERATURE_TABLE_SQL,
    "latest_temperature_hash": LATEST_TEMPERATURE_HASH_SQL,
    "stream_hash_write": LATEST_TEMPERATURE_HASH_SQL,
    "redis_hash_write": TEMPERATURE_KEYED_HASH_SQL,
    "ingest_quality_report": HOURLY_INGEST_QUALITY_SQL,
    "word_count_batch": WORD_COUNTS_SQL,
    "word_count_as_coded": W_WORD_COUNTS_SQL,
    "word_count_to_text": WORD_COUNT_LINES_SQL,
    "stream_word_totals": NON_EMPTY_WORD_COUNTS_SQL,
    "tokenize_lines": TOKEN_POSITIONS_SQL,
    "top_words": TOP_100_WORDS_SQL,
    "stream_word_count": RUNNING_WORD_COUNTS_SQL,
    "running_word_count": RUNNING_WORD_COUNTS_SQL,
}
