WITH totals AS (
    SELECT vehicle_id, vehicle_type,
           (SELECT coalesce(sum(cost), 0) FROM maintenance m WHERE m.vehicle_id = v.vehicle_id) AS cost,
           (SELECT coalesce(sum(total_weight_kg), 0) FROM trips t WHERE t.vehicle_id = v.vehicle_id) AS weight,
           (SELECT coalesce(sum(distance_km), 0) FROM trips t JOIN routes USING (route_id)
            WHERE t.vehicle_id = v.vehicle_id) AS km
    FROM vehicles v
)
SELECT vehicle_id, vehicle_type, cost::DECIMAL(20, 2) AS maintenance_cost, weight::DECIMAL(20, 2) AS load_kg,
       km::DECIMAL(20, 2) AS distance_km,
       (round(cost * 10000 / nullif(km * 100, 0))::BIGINT * 0.01)::DECIMAL(20, 2) AS cost_per_km
FROM totals
ORDER BY cost_per_km DESC NULLS FIRST, vehicle_id
