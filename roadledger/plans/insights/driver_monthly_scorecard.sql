WITH per_trip AS (
    SELECT trip_id, driver_id, date_trunc('month', departure_datetime)::DATE AS month,
           fuel_consumed_liters AS fuel, distance_km AS km, count(delivery_id) AS stops,
           count(*) FILTER (delivered_datetime > scheduled_datetime + INTERVAL 30 MINUTE) AS late_stops,
           count(*) FILTER (recipient_signature) AS signed_stops
    FROM trips t JOIN drivers USING (driver_id) LEFT JOIN routes USING (route_id) LEFT JOIN deliveries USING (trip_id)
    WHERE t.status = 'completed' AND departure_datetime IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT driver_id, month, count(*) AS trips,
           (sum(fuel) FILTER (fuel > 0 AND km > 0))::DOUBLE / sum(km) FILTER (fuel > 0 AND km > 0) AS liters_per_km,
           sum(stops)::BIGINT AS deliveries, sum(late_stops)::BIGINT AS late, sum(signed_stops)::BIGINT AS signed
    FROM per_trip
    GROUP BY 1, 2
)
SELECT *, sum(late) OVER recent / nullif(sum(deliveries) OVER recent, 0) AS late_share_3m
FROM months
WINDOW recent AS (PARTITION BY driver_id ORDER BY month RANGE INTERVAL 2 MONTH PRECEDING)
