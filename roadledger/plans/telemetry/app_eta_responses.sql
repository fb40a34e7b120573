WITH requests AS (SELECT * FROM {{parsed_calls}} WHERE kind = 'eta'),
positions AS (
    SELECT * FROM requests
    WHERE current_speed_kmh IS NOT NULL OR coalesce(json_type(body, '$.current_speed_kmh'), 'NULL') = 'NULL'
)
SELECT r.event_id, r.vehicle_id,
       CASE WHEN NOT list_has_all(r.given, ['vehicle_id', 'current_location', 'destination']) THEN 'invalid'
            WHEN e.event_id IS NULL THEN 'error' ELSE 'ok' END AS outcome,
       distance_remaining_km, eta, estimated_minutes
FROM requests r LEFT JOIN {{estimated_positions}} e ON e.event_id = r.event_id
