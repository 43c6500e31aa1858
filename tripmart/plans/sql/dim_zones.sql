-- The zone dimension: the staged zones.
WITH __TRIP_CTES__
SELECT locationid, borough, zone, service_zone FROM zones
