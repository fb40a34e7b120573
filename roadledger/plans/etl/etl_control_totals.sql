WITH runs(run_time) AS (
    VALUES (TIMESTAMP '2024-06-30 02:00'), ('2026-05-15 02:00'), ('2026-06-15 02:00'), ('2026-07-01 02:00')
),
valid AS {{valid_deliveries}},
facts AS {{replayed_facts}}
SELECT epoch(r.run_time)::BIGINT AS batch_id, r.run_time AS extraction_date,
       (SELECT count(*) FROM deliveries JOIN trips t USING (trip_id) WHERE t.arrival_datetime < r.run_time)
           AS records_extracted,
       (SELECT count(*) FROM valid v WHERE v.arrival_datetime < r.run_time) AS records_transformed,
       count(*) FILTER (f.run_time = r.run_time) AS records_loaded,
       (SELECT count(*) FROM valid v WHERE v.arrival_datetime < r.run_time AND length(v.delivery_status) > 20)
           AS errors,
       count(f.delivery_id) AS total_deliveries,
       sum(f.revenue)::DECIMAL(20, 2) AS total_revenue,
       sum(f.fuel)::DECIMAL(20, 2) AS total_fuel_liters,
       sum((f.minutes > f.run_median)::INT)::BIGINT AS delayed_deliveries_count
FROM runs r LEFT JOIN facts f ON f.run_time <= r.run_time
GROUP BY r.run_time
ORDER BY batch_id
