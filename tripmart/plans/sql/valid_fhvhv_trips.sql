-- Deduplicated, conformed fhvhv trips that break no quality rule.
WITH __TRIP_CTES__
SELECT * FROM valid_fhvhv
