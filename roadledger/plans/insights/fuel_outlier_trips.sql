SELECT trip_id, vehicle_id, driver_id, route_id, fuel_consumed_liters, count(*) OVER peers AS peer_trips,
       median(fuel_consumed_liters::DOUBLE) OVER peers AS median_liters,
       fuel_consumed_liters - median_liters AS excess_liters
FROM trips JOIN vehicles USING (vehicle_id)
WHERE fuel_consumed_liters > 0 AND route_id IS NOT NULL AND vehicle_type IS NOT NULL
WINDOW peers AS (PARTITION BY route_id, vehicle_type)
QUALIFY peer_trips >= 5 AND fuel_consumed_liters > 1.5 * median_liters::DECIMAL(12, 3)
