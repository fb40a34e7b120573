-- The three source tables as the last run sees them.
WITH vehicles AS (FROM main.vehicles WHERE coalesce(acquisition_date < TIMESTAMP '2026-07-01 02:00', true)),
drivers AS (FROM main.drivers WHERE coalesce(hire_date < TIMESTAMP '2026-07-01 02:00', true)),
fleet_updates AS (FROM main.fleet_updates WHERE received_at < TIMESTAMP '2026-07-01 02:00'),
runs(run_time) AS (
    VALUES (TIMESTAMP '2024-08-01 02:00'), (TIMESTAMP '2025-12-15 02:00'), (TIMESTAMP '2026-07-01 02:00')
),
facts AS (
    SELECT delivery_id, vehicle_id, driver_id, route_id, arrival_datetime::DATE AS full_date,
           coalesce(customer_name, 'Consumidor Final') AS customer_name, epoch(min(run_time))::BIGINT AS etl_batch_id
    FROM {{valid_deliveries}} JOIN runs ON arrival_datetime < run_time
    GROUP BY ALL
)
SELECT delivery_id, etl_batch_id, full_date, license_plate, d.status AS driver_status, license_expiry, route_code,
       f.customer_name, if(c.customer_name IS NULL, 'Individual', customer_type) AS customer_type
FROM facts f
LEFT JOIN {{vehicle_scd1_merge}} v USING (vehicle_id)
LEFT JOIN routes USING (route_id)
LEFT JOIN customer_types c ON c.customer_name = f.customer_name
LEFT JOIN {{driver_versions}} d ON d.driver_id = f.driver_id AND coalesce(full_date < valid_to, true)
                               AND (valid_from <= full_date OR valid_from = DATE '1900-01-01')
