-- The deliveries that pass the quality filter, with their measures. Quotients are taken in whole hundredths,
-- where a tie is exact even as a double.
SELECT d.* EXCLUDE (customer_name), coalesce(customer_name, 'Consumidor Final') AS customer_name,
       vehicle_id, driver_id, route_id, departure_datetime, arrival_datetime, fuel_consumed_liters AS trip_fuel,
       strftime(arrival_datetime, '%Y%m%d')::INT AS date_key,
       strftime(departure_datetime, '%H%M')::INT AS time_key,
       (round_even(date_diff('microsecond', departure_datetime, arrival_datetime) / 600000, 0)::BIGINT * 0.01)
           ::DECIMAL(12, 2) AS minutes,
       (round_even((package_weight_kg * 5 + 1000)::DOUBLE, 0)::BIGINT * 0.01)::DECIMAL(10, 2) AS fuel,
       (20000 + 500 * package_weight_kg)::DECIMAL(10, 2) AS revenue,
       (round_even((500000 * fuel + 150000) / stops, 0)::BIGINT * 0.01)::DECIMAL(10, 2) AS cost
FROM (SELECT *, count(*) OVER (PARTITION BY trip_id) AS stops FROM deliveries) d JOIN trips USING (trip_id)
WHERE arrival_datetime >= departure_datetime AND package_weight_kg > 0 AND package_weight_kg < 10000
