SELECT isodow(departure_datetime)::INT AS iso_dow, dayname(departure_datetime) AS day_name, count(*) AS undelivered
FROM deliveries JOIN trips USING (trip_id)
WHERE delivery_status <> 'delivered'
GROUP BY ALL
ORDER BY iso_dow
