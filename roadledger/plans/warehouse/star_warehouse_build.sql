SELECT delivery_id, delivery_id AS delivery_key, date_key, time_key AS scheduled_time_key,
       strftime(delivered_datetime, '%H%M')::INT AS delivered_time_key,
       v.vehicle_id, d.driver_id, r.route_id, customer_name, distance_km,
       try_cast(round_even(distance_km * 10000 / nullif(trip_fuel * 100, 0), 0)::BIGINT * 0.01 AS DECIMAL(5, 2))
           AS fuel_efficiency_km_per_liter,
       recipient_signature AS has_signature, NULL::BOOLEAN AS is_damaged,
       epoch(TIMESTAMP '2026-07-01 02:00')::BIGINT AS etl_batch_id
FROM {{valid_deliveries}} f
LEFT JOIN vehicles v ON v.vehicle_id = f.vehicle_id
LEFT JOIN drivers d ON d.driver_id = f.driver_id
LEFT JOIN routes r ON r.route_id = f.route_id
