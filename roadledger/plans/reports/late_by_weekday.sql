SELECT isodow(departure_datetime)::INT AS iso_dow, dayname(departure_datetime) AS day_name,
       count(*) AS deliveries,
       count(*) FILTER (delivered_datetime > scheduled_datetime + INTERVAL 30 MINUTE) AS late,
       late / count(*) AS late_share
FROM deliveries JOIN trips USING (trip_id)
WHERE scheduled_datetime IS NOT NULL AND delivered_datetime IS NOT NULL AND departure_datetime IS NOT NULL
GROUP BY 1, 2
ORDER BY iso_dow
