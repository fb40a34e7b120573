SELECT route_id, route_code, origin_city, destination_city,
       (round(sum(fuel_consumed_liters) * 1000000 / nullif(sum(distance_km) * 100, 0))::BIGINT * 0.0001)
           ::DECIMAL(18, 4) AS liters_per_km,
       count(*) AS trips
FROM routes JOIN trips USING (route_id)
GROUP BY ALL
ORDER BY liters_per_km DESC NULLS FIRST, route_id
