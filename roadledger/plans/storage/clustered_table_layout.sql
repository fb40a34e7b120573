SELECT delivered_datetime::DATE AS delivered_date, driver_id, count(*) AS deliveries,
       count(DISTINCT trip_id) AS trips, sum(package_weight_kg)::DECIMAL(20, 2) AS weight_kg
FROM deliveries JOIN trips USING (trip_id)
WHERE delivery_status = 'delivered' AND strftime(delivered_datetime, '%Y-%m') = '2026-06'
  AND departure_datetime >= TIMESTAMP '2026-05-01'
GROUP BY 1, 2
