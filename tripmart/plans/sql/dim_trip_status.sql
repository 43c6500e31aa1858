-- Distinct code combinations of valid metered trips with labels; green keys hash five codes,
-- yellow keys four (yellow carries trip type 9999).
WITH __TRIP_CTES__,
green AS (
    SELECT DISTINCT payment_type, trip_type, vendorid, store_and_fwd_flag, ratecodeid,
        payment_type_description, final_rate_code_description, lpep_provider
    FROM valid_green
),
yellow AS (
    SELECT DISTINCT payment_type, CAST(9999 AS BIGINT) AS trip_type, vendorid, store_and_fwd_flag, ratecodeid,
        payment_type_description, final_rate_code_description, lpep_provider
    FROM valid_yellow
)
SELECT md5(concat_ws('-',
        coalesce(CAST(payment_type AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(trip_type AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(vendorid AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(store_and_fwd_flag, '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(ratecodeid AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS trip_status_id, *
FROM green
UNION ALL
SELECT md5(concat_ws('-',
        coalesce(CAST(payment_type AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(vendorid AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(store_and_fwd_flag, '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(ratecodeid AS VARCHAR), '_dbt_utils_surrogate_key_null_'))), *
FROM yellow
