-- Pickup points of the lines that parse, headers removed.
WITH header AS (
  SELECT value FROM trip_lines ORDER BY file_name, line_no LIMIT 1
),
body AS (
  SELECT l.file_name, l.line_no, l.value, string_split(l.value, ',') AS f
  FROM trip_lines AS l
  WHERE l.value IS DISTINCT FROM (SELECT value FROM header)
),
checked AS (
  SELECT file_name, line_no, value,
    CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') END AS ts,
    trim(f[6]) AS lon_text, trim(f[7]) AS lat_text, len(f) AS n_fields
  FROM body
),
parsed AS (
  SELECT file_name, line_no, ts, TRY_CAST(lon_text AS DOUBLE) AS lon, TRY_CAST(lat_text AS DOUBLE) AS lat
  FROM checked
  WHERE n_fields >= 7 AND ts IS NOT NULL
    AND (regexp_full_match(lon_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') OR lon_text = 'NaN')
    AND (regexp_full_match(lat_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') OR lat_text = 'NaN')
)
SELECT file_name, line_no, CAST(ts AS TIMESTAMP) AS ts, lon, lat FROM parsed
