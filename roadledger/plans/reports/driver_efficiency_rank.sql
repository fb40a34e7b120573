SELECT driver_id, first_name, last_name, count(*) AS trips,
       sum(fuel_consumed_liters)::DECIMAL(20, 2) AS fuel_liters,
       rank() OVER (ORDER BY coalesce(sum(fuel_consumed_liters), 0) = 0) AS efficiency_rank
FROM drivers JOIN trips t USING (driver_id)
WHERE t.status = 'completed'
GROUP BY 1, 2, 3
