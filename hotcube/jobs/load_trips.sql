-- What becomes of each file's lines: header, malformed, outside the area, or loaded.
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
SELECT l.file_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE l.value IS NOT DISTINCT FROM (SELECT value FROM header)) AS BIGINT) AS headers,
       CAST(count(*) FILTER (WHERE l.value IS DISTINCT FROM (SELECT value FROM header) AND p.line_no IS NULL) AS BIGINT) AS malformed,
       CAST(count(*) FILTER (WHERE p.line_no IS NOT NULL AND NOT coalesce(p.kept, false)) AS BIGINT) AS outside,
       CAST(count(*) FILTER (WHERE p.kept) AS BIGINT) AS loaded
FROM trip_lines AS l
LEFT JOIN (
  SELECT file_name, line_no, lon BETWEEN -74.25 AND -73.70 AND lat BETWEEN 40.50 AND 40.90
                             AND NOT isnan(lon) AND NOT isnan(lat) AS kept
  FROM parsed
) AS p ON p.file_name = l.file_name AND p.line_no = l.line_no
GROUP BY l.file_name
