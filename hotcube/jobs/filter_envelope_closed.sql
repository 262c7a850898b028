-- Trips whose pickup lies in the envelope; every column unchanged.
SELECT * FROM yellow_trips
WHERE pickup_longitude >= -74.25 AND pickup_longitude <= -73.70 AND pickup_latitude >= 40.50 AND pickup_latitude <= 40.90
  AND NOT isnan(pickup_longitude) AND NOT isnan(pickup_latitude)
