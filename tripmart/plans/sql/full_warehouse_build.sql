-- Per 2021 month and service: valid trips, the same month of 2019, their ratio,
-- minutes in the month and dropoffs in the five city boroughs.
WITH __TRIP_CTES__,
counted AS (
    SELECT yearmonth, industry_type_id, count(*) AS trip_count,
        count(*) FILTER (WHERE dropoff_locationid IN (
            SELECT locationid FROM zones
            WHERE borough IN ('Queens', 'Bronx', 'Brooklyn', 'Manhattan', 'Staten Island'))) AS nyc_dropoff_trip
    FROM trips
    WHERE yearmonth BETWEEN 201901 AND 201912 OR yearmonth BETWEEN 202101 AND 202112
    GROUP BY yearmonth, industry_type_id
)
SELECT CAST(c.yearmonth AS BIGINT) AS yearmonth, i.industry_type,
    CAST(c.trip_count AS BIGINT) AS trip_count, CAST(b.trip_count AS BIGINT) AS prepan_count,
    CAST(c.trip_count AS DOUBLE) / CAST(b.trip_count AS DOUBLE) AS trip_relv_prepan,
    CAST(date_diff('minute', make_date(c.yearmonth // 100, c.yearmonth % 100, 1)::TIMESTAMP,
        (make_date(c.yearmonth // 100, c.yearmonth % 100, 1) + INTERVAL 1 MONTH)::TIMESTAMP) AS BIGINT) AS minutes_in_month,
    CAST(c.nyc_dropoff_trip AS BIGINT) AS nyc_dropoff_trip
FROM counted c
JOIN counted b ON b.yearmonth = 201900 + c.yearmonth % 100 AND b.industry_type_id = c.industry_type_id
JOIN industries i ON i.industry_type_id = c.industry_type_id
WHERE c.yearmonth BETWEEN 202101 AND 202112 AND c.nyc_dropoff_trip > 0
