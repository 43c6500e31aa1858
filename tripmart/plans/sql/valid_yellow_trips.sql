-- Deduplicated, conformed yellow trips that break no quality rule.
WITH __TRIP_CTES__
SELECT * FROM valid_yellow
