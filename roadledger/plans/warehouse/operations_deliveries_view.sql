WITH flagged AS (SELECT *, minutes <= median(minutes::DOUBLE) OVER () AS is_on_time FROM {{valid_deliveries}})
SELECT arrival_datetime::DATE AS full_date, strftime(departure_datetime, '%H:%M') AS hour_24, license_plate,
       concat_ws(' ', first_name, last_name) AS driver_name, route_code, customer_name,
       minutes AS delivery_time_minutes, minutes AS delay_minutes, is_on_time, fuel AS fuel_consumed_liters
FROM flagged JOIN vehicles USING (vehicle_id) JOIN drivers USING (driver_id) JOIN routes USING (route_id)
