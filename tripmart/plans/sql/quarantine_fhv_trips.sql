-- Deduplicated, conformed fhv trips that break at least one quality rule, with the rule names.
WITH __TRIP_CTES__
SELECT * FROM tagged_fhv WHERE len(quality_warn) > 0 OR len(quality_drop) > 0
