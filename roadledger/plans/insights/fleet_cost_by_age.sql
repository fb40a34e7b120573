WITH entries(vehicle_id, km, fuel, toll, service) AS (
    SELECT vehicle_id, distance_km, 5000 * fuel_consumed_liters, toll_cost, 0
    FROM trips LEFT JOIN routes USING (route_id)
    UNION ALL
    SELECT vehicle_id, 0, 0, 0, cost FROM maintenance
)
SELECT vehicle_type,
       if(acquisition_date <= DATE '2026-07-01', date_sub('year', acquisition_date, DATE '2026-07-01'), NULL)::INT
           AS age_years,
       count(DISTINCT vehicle_id) AS vehicles, coalesce(sum(km), 0)::DECIMAL(20, 2) AS distance_km,
       coalesce(sum(fuel), 0)::DECIMAL(24, 2) AS fuel_cost, coalesce(sum(toll), 0)::DECIMAL(20, 2) AS toll_cost,
       coalesce(sum(service), 0)::DECIMAL(20, 2) AS maintenance_cost,
       (fuel_cost + toll_cost + maintenance_cost)::DOUBLE / nullif(distance_km, 0) AS cost_per_km
FROM vehicles LEFT JOIN entries USING (vehicle_id)
GROUP BY 1, 2
