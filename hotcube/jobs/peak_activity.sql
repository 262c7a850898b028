-- The busiest cell and day from coordinates cut as text, open envelope.
WITH header AS (
  SELECT value FROM trip_lines ORDER BY file_name, line_no LIMIT 1
),
body AS (
  SELECT string_split(l.value, ',') AS f FROM trip_lines AS l
  WHERE l.value IS DISTINCT FROM (SELECT value FROM header)
),
cut AS (
  SELECT CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') END AS ts,
         trim(left(f[6], 6)) AS lon_cut, trim(left(f[7], 7)) AS lat_cut, len(f) AS n_fields
  FROM body
),
pts AS (
  SELECT ts, TRY_CAST(lon_cut AS DOUBLE) AS lon, TRY_CAST(lat_cut AS DOUBLE) AS lat FROM cut
  WHERE n_fields >= 7 AND ts IS NOT NULL
    AND regexp_full_match(lon_cut, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND regexp_full_match(lat_cut, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
),
cells AS (
  SELECT (CAST(trunc(lon * 1000) AS BIGINT) + 74250) // 10 AS x,
         (CAST(trunc(lat * 1000) AS BIGINT) - 40500) // 10 AS y,
         CAST(day(ts) - 1 AS BIGINT) AS t
  FROM pts WHERE lon > -74.25 AND lon < -73.70 AND lat > 40.50 AND lat < 40.90
)
SELECT x, y, t, CAST(count(*) AS BIGINT) AS v FROM cells GROUP BY x, y, t ORDER BY v DESC, x, y, t LIMIT 1
