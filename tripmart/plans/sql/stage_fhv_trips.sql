-- Deduplicated, conformed fhv trips.
WITH __TRIP_CTES__
SELECT * FROM staged_fhv
