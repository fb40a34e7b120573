WITH sizes AS (
    SELECT (SELECT count(*) FROM vehicles) AS vehicles_rows, (SELECT count(*) FROM drivers) AS drivers_rows,
           (SELECT count(*) FROM routes) AS routes_rows, (SELECT count(*) FROM trips) AS trips_rows,
           (SELECT count(*) FROM deliveries) AS deliveries_rows, (SELECT count(*) FROM maintenance) AS maintenance_rows
),
per_trip AS (SELECT count(*) AS stops FROM deliveries GROUP BY trip_id)
SELECT TIMESTAMP '2026-07-01 02:00' AS summary_time, *,
       vehicles_rows + drivers_rows + routes_rows + trips_rows + deliveries_rows + maintenance_rows AS total_records,
       (SELECT avg(stops) FROM per_trip) AS avg_deliveries,
       (SELECT min(stops) FROM per_trip) AS min_deliveries,
       (SELECT max(stops) FROM per_trip) AS max_deliveries,
       NOT EXISTS {{quality_violation_rows}} AS validations_passed
FROM sizes
