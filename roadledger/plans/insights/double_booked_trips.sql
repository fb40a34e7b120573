WITH bookings AS (
    SELECT trip_id, departure_datetime, arrival_datetime, unnest(['vehicle', 'driver']) AS resource,
           unnest([vehicle_id, driver_id]) AS resource_id
    FROM trips
    WHERE arrival_datetime > departure_datetime
)
SELECT resource, a.trip_id, resource_id, count(*) AS overlapping_trips, min(b.trip_id) AS first_other_trip_id
FROM bookings a JOIN bookings b USING (resource, resource_id)
WHERE a.trip_id <> b.trip_id AND a.departure_datetime < b.arrival_datetime AND b.departure_datetime < a.arrival_datetime
GROUP BY ALL
