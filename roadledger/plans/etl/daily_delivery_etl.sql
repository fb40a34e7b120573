SELECT delivery_id, trip_id, date_key, time_key AS scheduled_time_key, vehicle_id AS vehicle_key,
       driver_id AS driver_key, route_id AS route_key, 1::BIGINT AS customer_key,
       'TRK-' || delivery_id AS tracking_number, minutes AS delivery_time_minutes, minutes AS delay_minutes,
       package_weight_kg, fuel AS fuel_consumed_liters, revenue AS revenue_per_delivery, delivery_status,
       minutes <= median(minutes::DOUBLE) OVER () AS is_on_time
FROM {{valid_deliveries}}
QUALIFY coalesce(length(delivery_status), 0) <= 20
