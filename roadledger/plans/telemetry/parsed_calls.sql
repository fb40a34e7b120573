-- Each app event once, with the payload fields that have their expected type, and those that were given at all.
WITH calls AS (
    SELECT DISTINCT event_id, event_time, kind, if(json_valid(payload), payload, NULL) AS body FROM app_events
),
typed AS (
    SELECT *,
           [if(json_type(body, path) LIKE '%BIGINT', try_cast(body ->> path AS BIGINT), NULL)
            FOR path IN ['$.delivery_id', '$.vehicle_id', '$.driver_id', '$.route_id']] AS ids,
           [if(json_type(body, path) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(body ->> path AS DOUBLE), NULL)
            FOR path IN ['$.current_location.lat', '$.current_location.lon', '$.destination.lat', '$.destination.lon',
                         '$.current_speed_kmh']] AS numbers
    FROM calls
)
SELECT event_id, event_time, kind, body,
       ids[1] AS delivery_id, ids[2] AS vehicle_id, ids[3] AS driver_id, ids[4] AS route_id,
       {lat: numbers[1], lon: numbers[2]} AS current_location, {lat: numbers[3], lon: numbers[4]} AS destination,
       numbers[5] AS current_speed_kmh,
       [name FOR name IN ['delivery_id', 'vehicle_id', 'current_location', 'destination', 'route_id']
        IF json_extract(body, '$.' || name)::VARCHAR NOT IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}')]
           AS given
FROM typed
