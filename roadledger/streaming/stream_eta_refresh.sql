WITH positions AS (SELECT DISTINCT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start FROM gps_pings)
SELECT vehicle_id, window_start, count(*) OVER (PARTITION BY vehicle_id, window_start) AS pings, event_id,
       distance_remaining_km, eta
FROM {{estimated_positions}}
QUALIFY row_number() OVER (PARTITION BY vehicle_id, window_start ORDER BY event_time DESC, event_id DESC) = 1
