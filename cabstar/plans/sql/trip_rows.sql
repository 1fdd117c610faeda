-- Shared prelude of the reference SQL: staged feeds, fact trips and location members,
-- written for DuckDB over the raw tables registered under their own names.
-- NaN is matched through its text form: isnan() misses the NaNs of these files in DuckDB 2.0.
-- ehail_fee is rounded to cents from its shortest decimal spelling (2.675 -> 2.68).
WITH staged_yellow_typed AS (
    SELECT
        vendorid AS vendorid,
        tpep_pickup_datetime AS tpep_pickup_datetime,
        tpep_dropoff_datetime AS tpep_dropoff_datetime,
        CASE WHEN CAST(passenger_count AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE passenger_count END AS passenger_count,
        CASE WHEN CAST(trip_distance AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE trip_distance END AS trip_distance,
        CASE WHEN CAST(ratecodeid AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE ratecodeid END AS ratecodeid,
        store_and_fwd_flag AS store_and_fwd_flag,
        pulocationid AS pulocationid,
        dolocationid AS dolocationid,
        payment_type AS payment_type,
        CASE WHEN CAST(fare_amount AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE fare_amount END AS fare_amount,
        CASE WHEN CAST(extra AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE extra END AS extra,
        CASE WHEN CAST(mta_tax AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE mta_tax END AS mta_tax,
        CASE WHEN CAST(tip_amount AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE tip_amount END AS tip_amount,
        CASE WHEN CAST(tolls_amount AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE tolls_amount END AS tolls_amount,
        CASE WHEN CAST(improvement_surcharge AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE improvement_surcharge END AS improvement_surcharge,
        CASE WHEN CAST(total_amount AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE total_amount END AS total_amount,
        CASE WHEN CAST(congestion_surcharge AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE congestion_surcharge END AS congestion_surcharge,
        CASE WHEN CAST(airport_fee AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE airport_fee END AS airport_fee
    FROM yellow_tripdata
),
staged_yellow_text AS (
    SELECT
        CAST(ROUND(CAST(CASE WHEN vendorid IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE vendorid END AS DOUBLE)) AS INTEGER) AS vendorid,
        CAST(CASE WHEN tpep_pickup_datetime IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tpep_pickup_datetime END AS TIMESTAMP) AS tpep_pickup_datetime,
        CAST(CASE WHEN tpep_dropoff_datetime IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tpep_dropoff_datetime END AS TIMESTAMP) AS tpep_dropoff_datetime,
        CAST(CASE WHEN passenger_count IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE passenger_count END AS DOUBLE) AS passenger_count,
        CAST(CASE WHEN trip_distance IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trip_distance END AS DOUBLE) AS trip_distance,
        CAST(CASE WHEN ratecodeid IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ratecodeid END AS DOUBLE) AS ratecodeid,
        CASE WHEN store_and_fwd_flag IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE store_and_fwd_flag END AS store_and_fwd_flag,
        CAST(ROUND(CAST(CASE WHEN pulocationid IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE pulocationid END AS DOUBLE)) AS INTEGER) AS pulocationid,
        CAST(ROUND(CAST(CASE WHEN dolocationid IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE dolocationid END AS DOUBLE)) AS INTEGER) AS dolocationid,
        CAST(ROUND(CAST(CASE WHEN payment_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_type END AS DOUBLE)) AS INTEGER) AS payment_type,
        CAST(CASE WHEN fare_amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE fare_amount END AS DOUBLE) AS fare_amount,
        CAST(CASE WHEN extra IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE extra END AS DOUBLE) AS extra,
        CAST(CASE WHEN mta_tax IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE mta_tax END AS DOUBLE) AS mta_tax,
        CAST(CASE WHEN tip_amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tip_amount END AS DOUBLE) AS tip_amount,
        CAST(CASE WHEN tolls_amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tolls_amount END AS DOUBLE) AS tolls_amount,
        CAST(CASE WHEN improvement_surcharge IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE improvement_surcharge END AS DOUBLE) AS improvement_surcharge,
        CAST(CASE WHEN total_amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE total_amount END AS DOUBLE) AS total_amount,
        CAST(CASE WHEN congestion_surcharge IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE congestion_surcharge END AS DOUBLE) AS congestion_surcharge,
        CAST(CASE WHEN airport_fee IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE airport_fee END AS DOUBLE) AS airport_fee
    FROM yellow_tripdata_text
),
staged_yellow AS (
    SELECT * FROM staged_yellow_typed
    UNION ALL
    SELECT * FROM staged_yellow_text
),
staged_green AS (
    SELECT
        vendorid AS vendorid,
        lpep_pickup_datetime AS lpep_pickup_datetime,
        lpep_dropoff_datetime AS lpep_dropoff_datetime,
        store_and_fwd_flag AS store_and_fwd_flag,
        CASE WHEN CAST(ratecodeid AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE ratecodeid END AS ratecodeid,
        pulocationid AS pulocationid,
        dolocationid AS dolocationid,
        CASE WHEN CAST(passenger_count AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE passenger_count END AS passenger_count,
        CASE WHEN CAST(trip_distance AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE trip_distance END AS trip_distance,
        CASE WHEN CAST(fare_amount AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE fare_amount END AS fare_amount,
        CASE WHEN CAST(extra AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE extra END AS extra,
        CASE WHEN CAST(mta_tax AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE mta_tax END AS mta_tax,
        CASE WHEN CAST(tip_amount AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE tip_amount END AS tip_amount,
        CASE WHEN CAST(tolls_amount AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE tolls_amount END AS tolls_amount,
        CAST(CASE WHEN CAST(ehail_fee AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE CAST(ehail_fee AS VARCHAR) END AS DECIMAL(8,2)) AS ehail_fee,
        CASE WHEN CAST(improvement_surcharge AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE improvement_surcharge END AS improvement_surcharge,
        CASE WHEN CAST(total_amount AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE total_amount END AS total_amount,
        payment_type AS payment_type,
        trip_type AS trip_type,
        CASE WHEN CAST(congestion_surcharge AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE congestion_surcharge END AS congestion_surcharge,
        CAST(NULL AS DOUBLE) AS airport_fee
    FROM green_tripdata
),
fact AS (
    SELECT
        COALESCE(vendorid, -1) AS vendor_id,
        1 AS taxi_type_id,
        tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime,
        passenger_count,
        trip_distance,
        COALESCE(pulocationid, -1) AS pickup_location_id,
        COALESCE(dolocationid, -1) AS dropoff_location_id,
        COALESCE(payment_type, -1) AS payment_type,
        fare_amount,
        extra,
        tip_amount,
        tolls_amount,
        improvement_surcharge,
        total_amount,
        congestion_surcharge,
        airport_fee,
        COALESCE(CAST(round_even(ratecodeid, 0) AS INTEGER), -1) AS rate_code_id,
        COALESCE(store_and_fwd_flag = 'Y', false) AS store_and_fwd_flag,
        mta_tax,
        CAST(NULL AS INTEGER) AS trip_type,
        CAST(NULL AS DOUBLE) AS ehail_fee
    FROM staged_yellow
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND tpep_pickup_datetime < tpep_dropoff_datetime
      AND trip_distance >= 0 AND total_amount >= 0
    UNION ALL
    SELECT
        COALESCE(vendorid, -1) AS vendor_id,
        2 AS taxi_type_id,
        lpep_pickup_datetime AS pickup_datetime,
        lpep_dropoff_datetime AS dropoff_datetime,
        passenger_count,
        trip_distance,
        COALESCE(pulocationid, -1) AS pickup_location_id,
        COALESCE(dolocationid, -1) AS dropoff_location_id,
        COALESCE(payment_type, -1) AS payment_type,
        fare_amount,
        extra,
        tip_amount,
        tolls_amount,
        improvement_surcharge,
        total_amount,
        congestion_surcharge,
        airport_fee,
        COALESCE(CAST(round_even(ratecodeid, 0) AS INTEGER), -1) AS rate_code_id,
        COALESCE(store_and_fwd_flag = 'Y', false) AS store_and_fwd_flag,
        mta_tax,
        trip_type AS trip_type,
        CAST(ehail_fee AS DOUBLE) AS ehail_fee
    FROM staged_green
    WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL AND lpep_pickup_datetime < lpep_dropoff_datetime
      AND trip_distance >= 0 AND total_amount >= 0
),
staged_lookup AS (
    SELECT
        CAST(LocationID AS INTEGER) AS locationid,
        CASE WHEN length(Borough) > 50 AND length(rtrim(Borough)) <= 50 THEN substr(Borough, 1, 50) ELSE Borough END AS borough,
        CASE WHEN length(Zone) > 100 AND length(rtrim(Zone)) <= 100 THEN substr(Zone, 1, 100) ELSE Zone END AS zone,
        CASE WHEN length(service_zone) > 50 AND length(rtrim(service_zone)) <= 50 THEN substr(service_zone, 1, 50) ELSE service_zone END AS service_zone
    FROM taxi_zone_lookup
),
location_members AS (
    SELECT locationid AS location_id, borough, zone, service_zone FROM staged_lookup
    UNION ALL
    SELECT -1, 'Unknown', 'Unknown', 'Unknown'
    WHERE NOT EXISTS (SELECT 1 FROM staged_lookup WHERE locationid = -1)
),
calendar AS (
    SELECT
        CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id,
        CAST(d AS DATE) AS date,
        CAST(year(d) AS INTEGER) AS year,
        CAST(month(d) AS INTEGER) AS month,
        CAST(day(d) AS INTEGER) AS day,
        rpad(dayname(d), 9, ' ') AS day_of_week,
        CAST(weekofyear(d) AS INTEGER) AS week_of_year,
        dayofweek(d) IN (0, 6) AS is_weekend
    FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS s(d)
)
