-- Valid trips per service and location pair: 2021 against 2019.
WITH __TRIP_CTES__
SELECT CAST(industry_type_id AS BIGINT) AS industry_type_id, CAST(pickup_locationid AS BIGINT) AS pickup_locationid,
    CAST(dropoff_locationid AS BIGINT) AS dropoff_locationid,
    CAST(count(*) FILTER (WHERE yearmonth // 100 = 2019) AS BIGINT) AS baseline_trips,
    CAST(count(*) FILTER (WHERE yearmonth // 100 = 2021) AS BIGINT) AS current_trips,
    CASE WHEN count(*) FILTER (WHERE yearmonth // 100 = 2019) = 0 THEN NULL
         ELSE CAST(count(*) FILTER (WHERE yearmonth // 100 = 2021) AS DOUBLE)
              / count(*) FILTER (WHERE yearmonth // 100 = 2019) END AS ratio
FROM trips WHERE yearmonth // 100 IN (2019, 2021)
GROUP BY industry_type_id, pickup_locationid, dropoff_locationid
