"""The toll jobs' results in plain DuckDB SQL. The tests compare both forms."""

_POSITIONS_CTE = r"""
positions AS (
    SELECT batch_id, line_no, least(v.batch_date, p.batch_date, m.batch_date) AS batch_date,
           string_split(v.raw_line, ',') AS vehicle, string_split(p.raw_line, e'\t') AS plaza,
           m.raw_line AS payment, string_split(m.raw_line[59:67], ' ') AS codes
    FROM (FROM toll_lines WHERE file_kind = 'vehicle') v
    FULL JOIN (FROM toll_lines WHERE file_kind = 'plaza') p USING (batch_id, line_no)
    FULL JOIN (FROM toll_lines WHERE file_kind = 'payment') m USING (batch_id, line_no)),
consolidated AS (
    SELECT batch_date, batch_id, line_no, nullif(vehicle[1], '') AS row_id,
           nullif(vehicle[2], '') AS passed_at, nullif(vehicle[3], '') AS vehicle_number,
           nullif(upper(vehicle[4]), '') AS vehicle_type, nullif(plaza[5], '') AS axles,
           nullif(plaza[6], '') AS plaza_id, nullif(plaza[7], '') AS plaza_code,
           nullif(codes[1], '') AS payment_code, nullif(codes[2], '') AS vehicle_code
    FROM positions)"""

_MESSAGES_CTE = r"""
parsed AS (
    SELECT *, string_split(message_text, ',') AS f,
           try_strptime(regexp_extract(
               regexp_replace(lower(f[1]), ' +', ' ', 'g'),
               '^(?:mon|tue|wed|thu|fri|sat|sun) (\w{3} \d\d? \d\d:\d\d:\d\d \d{4})$', 1),
               '%b %d %H:%M:%S %Y') AS passed_at,
           CASE WHEN len(f) IS DISTINCT FROM 4 THEN 'field_count'
                WHEN passed_at IS NULL OR year(passed_at) < 1 THEN 'bad_time'
                WHEN NOT regexp_full_match(f[2] || ',' || f[4], '\d{1,18},\d{1,18}') THEN 'bad_id'
           END AS reason
    FROM toll_messages),
traffic AS (
    SELECT message_id, received_at, passed_at, try_cast(f[2] AS BIGINT) AS vehicle_id,
           f[3] AS vehicle_type, try_cast(f[4] AS BIGINT) AS plaza_id
    FROM parsed WHERE reason IS NULL)"""

TOLL_FILES_CONSOLIDATE = (
    f"WITH {_POSITIONS_CTE} SELECT * EXCLUDE (batch_date) FROM consolidated"
)

TOLL_FILE_MISMATCHES = f"""
WITH {_POSITIONS_CTE},
row_ids AS (
    SELECT *, [nullif(trim(x, ' '), '') FOR x IN [vehicle[1], plaza[1], payment[:10]]] AS ids
    FROM positions)
SELECT batch_id, line_no, ids[1] AS vehicle_row_id, ids[2] AS plaza_row_id,
       ids[3] AS payment_row_id, if(list_count(ids) < 3, 'missing', 'different') AS problem
FROM row_ids WHERE list_count(ids) < 3 OR list_unique(ids) > 1"""

TOLL_PLAZA_PAYMENT_SUMMARY = f"""
WITH {_POSITIONS_CTE}
SELECT batch_date, plaza_id, vehicle_type, payment_code, count(*) AS passages,
       count(DISTINCT vehicle_number) AS vehicles
FROM consolidated GROUP BY ALL"""

TOLL_STREAM_INGEST = f"WITH {_MESSAGES_CTE} SELECT * EXCLUDE (received_at) FROM traffic"

TOLL_STREAM_REJECTS = f"""
WITH {_MESSAGES_CTE}
SELECT message_id, received_at, message_text, reason FROM parsed WHERE reason IS NOT NULL"""

TOLL_STREAM_HOURLY_TRAFFIC = f"""
WITH {_MESSAGES_CTE}
SELECT date_trunc('hour', passed_at) AS hour_start, plaza_id, vehicle_type, count(*) AS passages,
       count(*) FILTER (epoch_us(received_at) - epoch_us(passed_at) > 600e6) AS late_passages
FROM traffic GROUP BY ALL"""

TOLL_STREAM_UNIQUE_PASSAGES = f"""
WITH {_MESSAGES_CTE} SELECT DISTINCT passed_at, vehicle_id, vehicle_type, plaza_id FROM traffic"""

TOLL_STREAM_VEHICLE_TRIPS = f"""
WITH {_MESSAGES_CTE},
pauses AS (
    SELECT *, epoch(passed_at - lag(passed_at) OVER in_time) AS pause
    FROM traffic WINDOW in_time AS (PARTITION BY vehicle_id ORDER BY passed_at)),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER in_time AS trip
    FROM pauses WINDOW in_time AS (PARTITION BY vehicle_id ORDER BY passed_at))
SELECT vehicle_id, min(passed_at) AS trip_start, max(passed_at) AS trip_end, count(*) AS passages,
       count(DISTINCT plaza_id) AS plazas
FROM numbered GROUP BY vehicle_id, trip"""

# The exact figures that the frequent-vehicle sketch estimates.
PASSAGES_BY_VEHICLE = f"""
WITH {_MESSAGES_CTE} SELECT vehicle_id, count(*) AS passages FROM traffic GROUP BY ALL"""

TOLL_DAILY_LOAD = f"""
WITH received AS (
    SELECT batch_id, min(batch_date) AS delivery_date,
           if(delivery_date = max(delivery_date) OVER (), 'daily', 'backfill') AS loaded_by,
           count(*) FILTER (file_kind = 'vehicle') AS vehicle_lines,
           count(*) FILTER (file_kind = 'plaza') AS plaza_lines,
           count(*) FILTER (file_kind = 'payment') AS payment_lines,
           count(*) - vehicle_lines - plaza_lines - payment_lines AS stray_lines
    FROM toll_lines GROUP BY batch_id),
stored AS ({TOLL_FILES_CONSOLIDATE}),
complete AS (SELECT * FROM stored WHERE COLUMNS(*) IS NOT NULL)
SELECT *, (SELECT count(*) FROM stored WHERE batch_id = received.batch_id) AS stored_rows,
       (SELECT count(*) FROM complete WHERE batch_id = received.batch_id) AS complete_rows
FROM received"""

TOLL_PLAZA_TRAVEL_TIMES = f"""
WITH {_MESSAGES_CTE},
steps AS (
    SELECT plaza_id AS from_plaza_id, lead(plaza_id) OVER in_time AS to_plaza_id,
           hour(passed_at)::INT AS start_hour,
           date_diff('second', passed_at, lead(passed_at) OVER in_time) AS seconds
    FROM (SELECT DISTINCT vehicle_id, passed_at, plaza_id FROM traffic)
    WINDOW in_time AS (PARTITION BY vehicle_id ORDER BY passed_at, plaza_id))
SELECT from_plaza_id, to_plaza_id, start_hour, count(*) AS legs, avg(seconds) AS avg_seconds,
       quantile_disc(seconds, 0.5)::INT AS median_seconds,
       quantile_disc(seconds, 0.9)::INT AS p90_seconds
FROM steps WHERE from_plaza_id <> to_plaza_id AND seconds BETWEEN 1 AND 1800 GROUP BY ALL"""
