-- Valid metered trips and money totals per file month, service and payment label.
WITH __TRIP_CTES__,
metered AS (
    SELECT yearmonth, 0 AS industry_type_id, payment_type_description, total_amount, tip_amount FROM valid_yellow
    UNION ALL SELECT yearmonth, 1, payment_type_description, total_amount, tip_amount FROM valid_green
)
SELECT CAST(yearmonth AS BIGINT) AS yearmonth, CAST(industry_type_id AS BIGINT) AS industry_type_id,
    payment_type_description, CAST(count(*) AS BIGINT) AS trips,
    sum(total_amount) AS total_amount_sum, sum(tip_amount) AS tip_amount_sum
FROM metered GROUP BY ALL
