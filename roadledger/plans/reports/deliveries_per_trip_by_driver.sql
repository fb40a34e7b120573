SELECT driver_id, employee_code, first_name, last_name,
       (round(100 * count(*) / count(DISTINCT trip_id))::BIGINT * 0.01)::DECIMAL(12, 2) AS avg_deliveries
FROM drivers JOIN trips USING (driver_id) JOIN deliveries USING (trip_id)
WHERE departure_datetime >= TIMESTAMP '2026-01-01'
GROUP BY ALL
ORDER BY avg_deliveries DESC, driver_id
