-- Shared CTEs: staged zones and, per service, deduplicated, conformed,
-- tagged and valid trips, written independently of the Spark code.
-- The run's reference time is now(); times are formatted in UTC.
zones AS (
    SELECT locationid, borough, zone, replace(service_zone, 'Boro', 'Green') AS service_zone
    FROM taxi_zone_lookup
),
dedup_yellow AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID
            ORDER BY yearmonth NULLS LAST, VendorID NULLS LAST, passenger_count NULLS LAST,
                trip_distance NULLS LAST, RatecodeID NULLS LAST, store_and_fwd_flag NULLS LAST,
                payment_type NULLS LAST, fare_amount NULLS LAST, extra NULLS LAST, mta_tax NULLS LAST,
                tip_amount NULLS LAST, tolls_amount NULLS LAST, improvement_surcharge NULLS LAST,
                total_amount NULLS LAST, congestion_surcharge NULLS LAST) AS rn
        FROM raw_yellow_trips) WHERE rn = 1
),
dedup_green AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID
            ORDER BY yearmonth NULLS LAST, VendorID NULLS LAST, store_and_fwd_flag NULLS LAST,
                RatecodeID NULLS LAST, passenger_count NULLS LAST, trip_distance NULLS LAST,
                fare_amount NULLS LAST, extra NULLS LAST, mta_tax NULLS LAST, tip_amount NULLS LAST,
                tolls_amount NULLS LAST, ehail_fee NULLS LAST, improvement_surcharge NULLS LAST,
                total_amount NULLS LAST, payment_type NULLS LAST, trip_type NULLS LAST,
                congestion_surcharge NULLS LAST) AS rn
        FROM raw_green_trips) WHERE rn = 1
),
dedup_fhv AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY pickup_datetime, dropOff_datetime, PUlocationID, DOlocationID
            ORDER BY yearmonth NULLS LAST, dispatching_base_num NULLS LAST, SR_Flag NULLS LAST,
                Affiliated_base_number NULLS LAST) AS rn
        FROM raw_fhv_trips) WHERE rn = 1
),
dedup_fhvhv AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY pickup_datetime, dropoff_datetime, PULocationID, DOLocationID
            ORDER BY yearmonth NULLS LAST, hvfhs_license_num NULLS LAST, dispatching_base_num NULLS LAST,
                SR_Flag NULLS LAST) AS rn
        FROM raw_fhvhv_trips) WHERE rn = 1
),
staged_yellow AS (
    SELECT
        md5(concat_ws('-',
            coalesce(strftime(timezone('UTC', tpep_pickup_datetime), '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_'),
            coalesce(strftime(timezone('UTC', tpep_dropoff_datetime), '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_'),
            coalesce(CAST(PULocationID AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
            coalesce(CAST(DOLocationID AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
            'yellow')) AS tripid,
        VendorID AS vendorid, RatecodeID AS ratecodeid,
        PULocationID AS pickup_locationid, DOLocationID AS dropoff_locationid,
        timezone('UTC', tpep_pickup_datetime) AS pickup_datetime,
        timezone('UTC', tpep_dropoff_datetime) AS dropoff_datetime,
        yearmonth, store_and_fwd_flag, passenger_count,
        CAST(trip_distance AS DECIMAL(38, 9)) AS trip_distance,
        CAST(fare_amount AS DECIMAL(38, 9)) AS fare_amount,
        CAST(extra AS DECIMAL(38, 9)) AS extra,
        CAST(mta_tax AS DECIMAL(38, 9)) AS mta_tax,
        CAST(tip_amount AS DECIMAL(38, 9)) AS tip_amount,
        CAST(tolls_amount AS DECIMAL(38, 9)) AS tolls_amount,
        CAST(improvement_surcharge AS DECIMAL(38, 9)) AS improvement_surcharge,
        CAST(total_amount AS DECIMAL(38, 9)) AS total_amount,
        CAST(congestion_surcharge AS DECIMAL(38, 9)) AS congestion_surcharge,
        coalesce(payment_type, 0) AS payment_type,
        CASE coalesce(payment_type, 0) WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END
            AS payment_type_description,
        CASE RatecodeID WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
            WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride'
            ELSE 'EMPTY' END AS final_rate_code_description,
        CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies and LLC' WHEN 2 THEN 'VeriFone Inc.'
            ELSE 'EMPTY' END AS lpep_provider
    FROM dedup_yellow
),
staged_green AS (
    SELECT
        md5(concat_ws('-',
            coalesce(strftime(timezone('UTC', lpep_pickup_datetime), '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_'),
            coalesce(strftime(timezone('UTC', lpep_dropoff_datetime), '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_'),
            coalesce(CAST(PULocationID AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
            coalesce(CAST(DOLocationID AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
            'green')) AS tripid,
        VendorID AS vendorid, RatecodeID AS ratecodeid,
        PULocationID AS pickup_locationid, DOLocationID AS dropoff_locationid,
        timezone('UTC', lpep_pickup_datetime) AS pickup_datetime,
        timezone('UTC', lpep_dropoff_datetime) AS dropoff_datetime,
        yearmonth, store_and_fwd_flag, passenger_count,
        CAST(trip_distance AS DECIMAL(38, 9)) AS trip_distance,
        trip_type,
        CASE trip_type WHEN 1 THEN 'Street-hail' WHEN 2 THEN 'Dispatch' ELSE 'EMPTY' END AS trip_type_description,
        CAST(fare_amount AS DECIMAL(38, 9)) AS fare_amount,
        CAST(extra AS DECIMAL(38, 9)) AS extra,
        CAST(mta_tax AS DECIMAL(38, 9)) AS mta_tax,
        CAST(tip_amount AS DECIMAL(38, 9)) AS tip_amount,
        CAST(tolls_amount AS DECIMAL(38, 9)) AS tolls_amount,
        CAST(ehail_fee AS DECIMAL(38, 9)) AS ehail_fee,
        CAST(improvement_surcharge AS DECIMAL(38, 9)) AS improvement_surcharge,
        CAST(total_amount AS DECIMAL(38, 9)) AS total_amount,
        CAST(congestion_surcharge AS DECIMAL(38, 9)) AS congestion_surcharge,
        coalesce(payment_type, 0) AS payment_type,
        CASE coalesce(payment_type, 0) WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END
            AS payment_type_description,
        CASE RatecodeID WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
            WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride'
            ELSE 'EMPTY' END AS final_rate_code_description,
        CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies and LLC' WHEN 2 THEN 'VeriFone Inc.'
            ELSE 'EMPTY' END AS lpep_provider
    FROM dedup_green
),
staged_fhv AS (
    SELECT
        md5(concat_ws('-',
            coalesce(strftime(timezone('UTC', pickup_datetime), '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_'),
            coalesce(strftime(timezone('UTC', dropOff_datetime), '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_'),
            coalesce(CAST(PUlocationID AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
            coalesce(CAST(DOlocationID AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
            'fhv')) AS tripid,
        PUlocationID AS pickup_locationid, DOlocationID AS dropoff_locationid,
        timezone('UTC', pickup_datetime) AS pickup_datetime,
        timezone('UTC', dropOff_datetime) AS dropoff_datetime,
        yearmonth, dispatching_base_num, SR_Flag AS sr_flag, Affiliated_base_number AS affiliated_base_number
    FROM dedup_fhv
),
staged_fhvhv AS (
    SELECT
        md5(concat_ws('-',
            coalesce(strftime(timezone('UTC', pickup_datetime), '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_'),
            coalesce(strftime(timezone('UTC', dropoff_datetime), '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_'),
            coalesce(CAST(PULocationID AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
            coalesce(CAST(DOLocationID AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
            'fhvhv')) AS tripid,
        PULocationID AS pickup_locationid, DOLocationID AS dropoff_locationid,
        timezone('UTC', pickup_datetime) AS pickup_datetime,
        timezone('UTC', dropoff_datetime) AS dropoff_datetime,
        yearmonth, dispatching_base_num, hvfhs_license_num, SR_Flag AS sr_flag
    FROM dedup_fhvhv
),
as_of AS (SELECT timezone('UTC', now()) AS t),
tagged_yellow AS (
    SELECT s.*,
        list_filter([
            CASE WHEN pickup_datetime IS NULL THEN 'pickup_datetime_null' END,
            CASE WHEN dropoff_datetime IS NULL THEN 'dropoff_datetime_null' END,
            CASE WHEN fare_amount < 0 THEN 'fare_amount_negative' END,
            CASE WHEN passenger_count = 0 THEN 'passenger_count_zero' END,
            CASE WHEN trip_distance < 0 THEN 'trip_distance_negative' END,
            CASE WHEN total_amount < 0 THEN 'total_amount_negative' END], lambda x: x IS NOT NULL) AS quality_warn,
        list_filter([
            CASE WHEN pickup_datetime > (SELECT t FROM as_of) THEN 'pickup_datetime_invalid' END,
            CASE WHEN dropoff_datetime > (SELECT t FROM as_of) THEN 'dropoff_datetime_invalid' END,
            CASE WHEN pickup_datetime > dropoff_datetime THEN 'pickup_dropoff_invalid' END,
            CASE WHEN fare_amount IS NULL THEN 'fare_amount_null' END,
            CASE WHEN total_amount IS NULL THEN 'total_amount_null' END], lambda x: x IS NOT NULL) AS quality_drop,
        CAST([] AS VARCHAR[]) AS fixes_applied
    FROM staged_yellow s
),
tagged_green AS (
    SELECT s.*,
        list_filter([
            CASE WHEN pickup_datetime IS NULL THEN 'pickup_datetime_null' END,
            CASE WHEN dropoff_datetime IS NULL THEN 'dropoff_datetime_null' END,
            CASE WHEN fare_amount < 0 THEN 'fare_amount_negative' END,
            CASE WHEN passenger_count = 0 THEN 'passenger_count_zero' END,
            CASE WHEN trip_distance < 0 THEN 'trip_distance_negative' END,
            CASE WHEN total_amount < 0 THEN 'total_amount_negative' END], lambda x: x IS NOT NULL) AS quality_warn,
        list_filter([
            CASE WHEN pickup_datetime > (SELECT t FROM as_of) THEN 'pickup_datetime_invalid' END,
            CASE WHEN dropoff_datetime > (SELECT t FROM as_of) THEN 'dropoff_datetime_invalid' END,
            CASE WHEN pickup_datetime > dropoff_datetime THEN 'pickup_dropoff_invalid' END,
            CASE WHEN fare_amount IS NULL THEN 'fare_amount_null' END,
            CASE WHEN total_amount IS NULL THEN 'total_amount_null' END], lambda x: x IS NOT NULL) AS quality_drop,
        CAST([] AS VARCHAR[]) AS fixes_applied
    FROM staged_green s
),
tagged_fhv AS (
    SELECT s.*,
        list_filter([
            CASE WHEN pickup_datetime IS NULL THEN 'pickup_datetime_null' END,
            CASE WHEN dropoff_datetime IS NULL THEN 'dropoff_datetime_null' END,
            CASE WHEN pickup_locationid < 0 THEN 'pickup_locationid_negative' END,
            CASE WHEN dropoff_locationid < 0 THEN 'dropoff_locationid_negative' END], lambda x: x IS NOT NULL) AS quality_warn,
        list_filter([
            CASE WHEN pickup_datetime > (SELECT t FROM as_of) THEN 'pickup_datetime_invalid' END,
            CASE WHEN dropoff_datetime > (SELECT t FROM as_of) THEN 'dropoff_datetime_invalid' END,
            CASE WHEN pickup_datetime > dropoff_datetime THEN 'pickup_dropoff_invalid' END], lambda x: x IS NOT NULL) AS quality_drop,
        CAST([] AS VARCHAR[]) AS fixes_applied
    FROM staged_fhv s
),
tagged_fhvhv AS (
    SELECT s.*,
        list_filter([
            CASE WHEN pickup_datetime IS NULL THEN 'pickup_datetime_null' END,
            CASE WHEN dropoff_datetime IS NULL THEN 'dropoff_datetime_null' END,
            CASE WHEN pickup_locationid < 0 THEN 'pickup_locationid_negative' END,
            CASE WHEN dropoff_locationid < 0 THEN 'dropoff_locationid_negative' END], lambda x: x IS NOT NULL) AS quality_warn,
        list_filter([
            CASE WHEN pickup_datetime > (SELECT t FROM as_of) THEN 'pickup_datetime_invalid' END,
            CASE WHEN dropoff_datetime > (SELECT t FROM as_of) THEN 'dropoff_datetime_invalid' END,
            CASE WHEN pickup_datetime > dropoff_datetime THEN 'pickup_dropoff_invalid' END], lambda x: x IS NOT NULL) AS quality_drop,
        CAST([] AS VARCHAR[]) AS fixes_applied
    FROM staged_fhvhv s
),
valid_yellow AS (SELECT * EXCLUDE (quality_warn, quality_drop, fixes_applied) FROM tagged_yellow WHERE len(quality_warn) = 0 AND len(quality_drop) = 0),
valid_green AS (SELECT * EXCLUDE (quality_warn, quality_drop, fixes_applied) FROM tagged_green WHERE len(quality_warn) = 0 AND len(quality_drop) = 0),
valid_fhv AS (SELECT * EXCLUDE (quality_warn, quality_drop, fixes_applied) FROM tagged_fhv WHERE len(quality_warn) = 0 AND len(quality_drop) = 0),
valid_fhvhv AS (SELECT * EXCLUDE (quality_warn, quality_drop, fixes_applied) FROM tagged_fhvhv WHERE len(quality_warn) = 0 AND len(quality_drop) = 0),
trips AS (
    SELECT yearmonth, 0 AS industry_type_id, pickup_locationid, dropoff_locationid, pickup_datetime, dropoff_datetime FROM valid_yellow
    UNION ALL SELECT yearmonth, 1, pickup_locationid, dropoff_locationid, pickup_datetime, dropoff_datetime FROM valid_green
    UNION ALL SELECT yearmonth, 2, pickup_locationid, dropoff_locationid, pickup_datetime, dropoff_datetime FROM valid_fhv
    UNION ALL SELECT yearmonth, 3, pickup_locationid, dropoff_locationid, pickup_datetime, dropoff_datetime FROM valid_fhvhv
),
industries AS (SELECT * FROM (VALUES (0, 'Yellow'), (1, 'Green'), (2, 'FHV'), (3, 'FHVHV')) v(industry_type_id, industry_type))
