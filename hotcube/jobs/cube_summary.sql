-- Real-valued moments of the pickup cube on a grid fitted to the wide envelope.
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
),
kept AS (SELECT ts, lon, lat FROM parsed
  WHERE lon >= -74.25 AND lon <= -73.20 AND lat >= 40.50 AND lat <= 40.90 AND NOT isnan(lon) AND NOT isnan(lat)),
o AS (SELECT min(lon) AS x0, min(lat) AS y0 FROM kept),
cube AS (
  SELECT CAST(greatest(ceil((k.lon - o.x0) * 100) - 1, 0) AS BIGINT) AS x,
         CAST(greatest(ceil((k.lat - o.y0) * 100) - 1, 0) AS BIGINT) AS y,
         day(k.ts) AS d, count(*) AS v
  FROM kept AS k CROSS JOIN o GROUP BY 1, 2, 3
),
s AS (SELECT CAST(count(*) AS BIGINT) AS n, CAST(coalesce(sum(v), 0) AS BIGINT) AS total,
             CAST(coalesce(sum(CAST(v AS HUGEINT) * v), 0) AS BIGINT) AS total_sq FROM cube)
SELECT n, total, total_sq,
       CASE WHEN n > 0 THEN CAST(total AS DOUBLE) / n END AS mean,
       CASE WHEN n > 0 THEN sqrt(greatest(CAST(total_sq AS DOUBLE) / n - (CAST(total AS DOUBLE) / n) * (CAST(total AS DOUBLE) / n), 0)) END AS sd
FROM s
