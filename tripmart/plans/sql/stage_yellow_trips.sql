-- Deduplicated, conformed yellow trips.
WITH __TRIP_CTES__
SELECT * FROM staged_yellow
