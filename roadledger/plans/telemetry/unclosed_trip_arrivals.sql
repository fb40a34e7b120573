WITH sightings AS (
    SELECT DISTINCT event_id, event_time, vehicle_id, route_id,
           111 * sqrt((current_location.lat - destination.lat) ** 2
                      + (current_location.lon - destination.lon) ** 2) AS km
    FROM gps_pings
    WHERE vehicle_id <> 0 AND (current_location.lat <> 0 OR current_location.lon <> 0) AND isfinite(km)
),
assigned AS (
    SELECT t.*, event_time, km, epoch(event_time - departure_datetime) / 60 AS minutes
    FROM sightings JOIN trips t USING (vehicle_id, route_id)
    WHERE departure_datetime <= event_time AND lower(trim(status)) IS DISTINCT FROM 'cancelled'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY departure_datetime DESC, trip_id DESC) = 1
)
SELECT trip_id, vehicle_id, route_id, min(event_time) AS seen_at_destination
FROM assigned there LEFT JOIN routes USING (route_id)
WHERE arrival_datetime IS NULL AND km <= 5
  AND if(estimated_duration_hours > 0,
         minutes BETWEEN 30 * estimated_duration_hours AND 180 * estimated_duration_hours, minutes BETWEEN 15 AND 2880)
  AND EXISTS (FROM assigned away
              WHERE away.trip_id = there.trip_id AND away.km > 5 AND away.event_time < there.event_time)
GROUP BY ALL
