WITH located AS (
    SELECT DISTINCT event_id, event_time, vehicle_id, current_speed_kmh,
           current_location.lat AS lat, current_location.lon AS lon
    FROM gps_pings
    WHERE vehicle_id <> 0 AND isfinite(lat) AND isfinite(lon) AND (lat <> 0 OR lon <> 0)
),
steps AS (
    SELECT *, coalesce(event_time - lag(event_time) OVER track <= INTERVAL 30 MINUTE, false) AS continues,
           111 * sqrt((lat - lag(lat) OVER track) ** 2 + (lon - lag(lon) OVER track) ** 2) AS km
    FROM located
    WINDOW track AS (PARTITION BY vehicle_id ORDER BY event_time, event_id)
),
numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY vehicle_id ORDER BY event_time, event_id) AS number
    FROM steps
)
SELECT vehicle_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS pings,
       count(*) FILTER (current_speed_kmh = 0) AS stopped_pings, sum(if(continues, km, 0)) AS distance_km
FROM numbered
GROUP BY vehicle_id, number
