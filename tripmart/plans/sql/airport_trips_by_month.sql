-- Valid metered trips billed at the airport rate codes, per file month and service.
WITH __TRIP_CTES__,
metered AS (
    SELECT yearmonth, 0 AS industry_type_id, final_rate_code_description, fare_amount FROM valid_yellow
    UNION ALL SELECT yearmonth, 1, final_rate_code_description, fare_amount FROM valid_green
)
SELECT CAST(yearmonth AS BIGINT) AS yearmonth, CAST(industry_type_id AS BIGINT) AS industry_type_id,
    final_rate_code_description, CAST(count(*) AS BIGINT) AS trips, sum(fare_amount) AS fare_amount_sum
FROM metered WHERE final_rate_code_description IN ('JFK', 'Newark') GROUP BY ALL
