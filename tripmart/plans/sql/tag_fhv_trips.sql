-- Every deduplicated, conformed fhv trip with the names of the rules it breaks.
WITH __TRIP_CTES__
SELECT * FROM tagged_fhv
