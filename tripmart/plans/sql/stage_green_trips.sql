-- Deduplicated, conformed green trips.
WITH __TRIP_CTES__
SELECT * FROM staged_green
