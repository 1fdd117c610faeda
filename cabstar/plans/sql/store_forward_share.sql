SELECT taxi_type_id, vendor_id,
       CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(COUNT(*) FILTER (WHERE store_and_fwd_flag) AS BIGINT) AS stored,
       COUNT(*) FILTER (WHERE store_and_fwd_flag) / COUNT(*) AS share
FROM fact
GROUP BY 1, 2
