-- Zone lookup with the outer-borough service zone relabelled.
WITH __TRIP_CTES__
SELECT locationid, borough, zone, service_zone FROM zones
