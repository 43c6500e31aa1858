-- Label triples of the staged zones shared by two or more zone ids (NULL equal to NULL).
WITH __TRIP_CTES__
SELECT borough, zone, service_zone, CAST(count(DISTINCT locationid) AS BIGINT) AS ids,
    CAST(min(locationid) AS BIGINT) AS min_locationid, CAST(max(locationid) AS BIGINT) AS max_locationid
FROM zones GROUP BY borough, zone, service_zone
HAVING count(DISTINCT locationid) >= 2
