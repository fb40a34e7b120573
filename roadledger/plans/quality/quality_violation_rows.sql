SELECT 'overloaded_trips' AS check_name, trip_id AS row_id, vehicle_id AS parent_id,
       (total_weight_kg - capacity_kg)::DECIMAL(12, 2) AS excess_kg
FROM trips JOIN vehicles USING (vehicle_id)
WHERE total_weight_kg > capacity_kg
UNION ALL SELECT 'orphan_trips', trip_id, vehicle_id, NULL FROM trips ANTI JOIN vehicles USING (vehicle_id)
UNION ALL SELECT 'orphan_deliveries', delivery_id, trip_id, NULL FROM deliveries ANTI JOIN trips USING (trip_id)
UNION ALL SELECT 'reversed_trips', trip_id, vehicle_id, NULL FROM trips WHERE arrival_datetime < departure_datetime
UNION ALL SELECT 'missing_tracking', delivery_id, trip_id, NULL FROM deliveries WHERE coalesce(tracking_number, '') = ''
