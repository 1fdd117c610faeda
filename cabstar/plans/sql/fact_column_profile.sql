SELECT taxi_type_id, 'passenger_count' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE passenger_count IS NULL) AS BIGINT) AS null_rows,
       CAST(MIN(passenger_count) AS DOUBLE) AS min_value, CAST(MAX(passenger_count) AS DOUBLE) AS max_value, AVG(passenger_count) AS mean_value
FROM fact GROUP BY 1
UNION ALL
SELECT taxi_type_id, 'trip_distance' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE trip_distance IS NULL) AS BIGINT) AS null_rows,
       CAST(MIN(trip_distance) AS DOUBLE) AS min_value, CAST(MAX(trip_distance) AS DOUBLE) AS max_value, AVG(trip_distance) AS mean_value
FROM fact GROUP BY 1
UNION ALL
SELECT taxi_type_id, 'fare_amount' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE fare_amount IS NULL) AS BIGINT) AS null_rows,
       CAST(MIN(fare_amount) AS DOUBLE) AS min_value, CAST(MAX(fare_amount) AS DOUBLE) AS max_value, AVG(fare_amount) AS mean_value
FROM fact GROUP BY 1
UNION ALL
SELECT taxi_type_id, 'extra' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE extra IS NULL) AS BIGINT) AS null_rows,
       CAST(MIN(extra) AS DOUBLE) AS min_value, CAST(MAX(extra) AS DOUBLE) AS max_value, AVG(extra) AS mean_value
FROM fact GROUP BY 1
UNION ALL
SELECT taxi_type_id, 'mta_tax' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE mta_tax IS NULL) AS BIGINT) AS null_rows,
       CAST(MIN(mta_tax) AS DOUBLE) AS min_value, CAST(MAX(mta_tax) AS DOUBLE) AS max_value, AVG(mta_tax) AS mean_value
FROM fact GROUP BY 1
UNION ALL
SELECT taxi_type_id, 'tip_amount' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE tip_amount IS NULL) AS BIGINT) AS null_rows,
       CAST(MIN(tip_amount) AS DOUBLE) AS min_value, CAST(MAX(tip_amount) AS DOUBLE) AS max_value, AVG(tip_amount) AS mean_value
FROM fact GROUP BY 1
UNION ALL
SELECT taxi_type_id, 'tolls_amount' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE tolls_amount IS NULL) AS BIGINT) AS null_rows,
       CAST(MIN(tolls_amount) AS DOUBLE) AS min_value, CAST(MAX(tolls_amount) AS DOUBLE) AS max_value, AVG(tolls_amount) AS mean_value
FROM fact GROUP BY 1
UNION ALL
SELECT taxi_type_id, 'improvement_surcharge' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE improvement_surcharge IS NULL) AS BIGINT) AS null_rows,
       CAST(MIN(improvement_surcharge) AS DOUBLE) AS min_value, CAST(MAX(improvement_surcharge) AS DOUBLE) AS max_value, AVG(improvement_surcharge) AS mean_value
FROM fact GROUP BY 1
UNION ALL
SELECT taxi_type_id, 'total_amount' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) AS null_rows,
       CAST(MIN(total_amount) AS DOUBLE) AS min_value, CAST(MAX(total_amount) AS DOUBLE) AS max_value, AVG(total_amount) AS mean_value
FROM fact GROUP BY 1
UNION ALL
SELECT taxi_type_id, 'congestion_surcharge' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE congestion_surcharge IS NULL) AS BIGINT) AS null_rows,
       CAST(MIN(congestion_surcharge) AS DOUBLE) AS min_value, CAST(MAX(congestion_surcharge) AS DOUBLE) AS max_value, AVG(congestion_surcharge) AS mean_value
FROM fact GROUP BY 1
UNION ALL
SELECT taxi_type_id, 'airport_fee' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE airport_fee IS NULL) AS BIGINT) AS null_rows,
       CAST(MIN(airport_fee) AS DOUBLE) AS min_value, CAST(MAX(airport_fee) AS DOUBLE) AS max_value, AVG(airport_fee) AS mean_value
FROM fact GROUP BY 1
UNION ALL
SELECT taxi_type_id, 'ehail_fee' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE ehail_fee IS NULL) AS BIGINT) AS null_rows,
       CAST(MIN(ehail_fee) AS DOUBLE) AS min_value, CAST(MAX(ehail_fee) AS DOUBLE) AS max_value, AVG(ehail_fee) AS mean_value
FROM fact GROUP BY 1
