WITH positions AS (SELECT DISTINCT * FROM gps_pings)
SELECT p.event_id, p.vehicle_id,
       CASE WHEN coalesce(p.vehicle_id, 0) = 0 OR coalesce(p.current_location.lat, p.current_location.lon) IS NULL
                 OR coalesce(p.destination.lat, p.destination.lon) IS NULL THEN 'invalid'
            WHEN e.event_id IS NULL THEN 'error' ELSE 'ok' END AS outcome,
       distance_remaining_km, eta, estimated_minutes
FROM positions p LEFT JOIN {{estimated_positions}} e ON e.event_id = p.event_id
