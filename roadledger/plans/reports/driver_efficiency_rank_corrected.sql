WITH totals AS (
    SELECT driver_id, first_name, last_name, count(*) AS trips,
           sum(fuel_consumed_liters)::DECIMAL(20, 2) AS fuel_liters,
           sum(r.distance_km)::DECIMAL(20, 2) AS distance_km,
           (round(sum(fuel_consumed_liters) * 1000000 / (sum(r.distance_km) * 100))::BIGINT * 0.0001)
               ::DECIMAL(18, 4) AS liters_per_km
    FROM drivers JOIN trips t USING (driver_id) JOIN routes r USING (route_id)
    WHERE t.status = 'completed' AND fuel_consumed_liters > 0 AND r.distance_km > 0
    GROUP BY 1, 2, 3
)
SELECT *, rank() OVER (ORDER BY liters_per_km) AS efficiency_rank FROM totals
