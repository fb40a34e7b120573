SELECT destination_city, count(*) AS deliveries
FROM deliveries JOIN trips USING (trip_id) JOIN routes USING (route_id)
WHERE departure_datetime >= TIMESTAMP '2026-05-01'
GROUP BY 1
ORDER BY 2 DESC, 1
