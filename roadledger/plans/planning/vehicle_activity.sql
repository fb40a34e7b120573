SELECT vehicle_id, vehicle_type, count(trip_id) AS trip_count, min(departure_datetime) AS first_trip,
       max(departure_datetime) AS last_trip
FROM vehicles LEFT JOIN trips USING (vehicle_id)
GROUP BY ALL
