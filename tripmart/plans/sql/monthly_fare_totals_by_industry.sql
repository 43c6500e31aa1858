-- Valid metered trips and exact sums of every money column per file month and service.
WITH __TRIP_CTES__,
metered AS (
    SELECT yearmonth, 0 AS industry_type_id, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        CAST(NULL AS DECIMAL(38, 9)) AS ehail_fee, improvement_surcharge, total_amount, congestion_surcharge
    FROM valid_yellow
    UNION ALL
    SELECT yearmonth, 1, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
        improvement_surcharge, total_amount, congestion_surcharge
    FROM valid_green
)
SELECT CAST(yearmonth AS BIGINT) AS yearmonth, CAST(industry_type_id AS BIGINT) AS industry_type_id,
    CAST(count(*) AS BIGINT) AS trips, sum(fare_amount) AS fare_amount, sum(extra) AS extra, sum(mta_tax) AS mta_tax,
    sum(tip_amount) AS tip_amount, sum(tolls_amount) AS tolls_amount, sum(ehail_fee) AS ehail_fee,
    sum(improvement_surcharge) AS improvement_surcharge, sum(total_amount) AS total_amount,
    sum(congestion_surcharge) AS congestion_surcharge
FROM metered GROUP BY yearmonth, industry_type_id
