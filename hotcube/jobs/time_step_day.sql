-- Each trip's pickup day of month minus one.
SELECT tpep_pickup_datetime, CAST(day(tpep_pickup_datetime) - 1 AS BIGINT) AS t FROM yellow_trips
