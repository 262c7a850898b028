-- Top 50 cells by raw neighbourhood count, from raw lines, floor binning.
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
kept AS (
  SELECT ts, lon, lat FROM parsed
  WHERE lon >= -74.25 AND lon <= -73.70 AND lat >= 40.50 AND lat <= 40.90
    AND NOT isnan(lon) AND NOT isnan(lat)
),
fl AS (
  SELECT CAST(floor((lon - (-74.25)) / 0.01::DOUBLE) AS BIGINT) AS x,
         CAST(floor((lat - 40.5) / 0.01::DOUBLE) AS BIGINT) AS y,
         CAST(day(ts) - 1 AS BIGINT) AS t
  FROM kept
),
cube AS (SELECT x, y, t, count(*) AS v FROM fl WHERE x BETWEEN 0 AND 54 AND y BETWEEN 0 AND 39 AND t BETWEEN 0 AND 30 GROUP BY x, y, t),
offsets AS (
  SELECT a.d AS dx, b.d AS dy, c.d AS dt
  FROM range(-1, 2) AS a(d), range(-1, 2) AS b(d), range(-1, 2) AS c(d)
),
sums AS (
  SELECT c.x + o.dx AS x, c.y + o.dy AS y, c.t + o.dt AS t, CAST(sum(c.v) AS BIGINT) AS local_sum
  FROM cube AS c CROSS JOIN offsets AS o
  WHERE c.x + o.dx BETWEEN 0 AND 54 AND c.y + o.dy BETWEEN 0 AND 39 AND c.t + o.dt BETWEEN 0 AND 30
  GROUP BY 1, 2, 3
)
SELECT CAST(row_number() OVER (ORDER BY local_sum DESC, x, y, t) AS BIGINT) AS rank, x, y, t, local_sum
FROM sums ORDER BY local_sum DESC, x, y, t LIMIT 50
