-- Deduplicated, conformed fhvhv trips.
WITH __TRIP_CTES__
SELECT * FROM staged_fhvhv
