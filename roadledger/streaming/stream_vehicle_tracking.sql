WITH positions AS (SELECT DISTINCT * FROM gps_pings)
SELECT vehicle_id, event_id, event_time, current_location.lat, current_location.lon,
       destination.lat AS destination_lat, destination.lon AS destination_lon, speed AS current_speed_kmh,
       distance_remaining_km, eta
FROM {{estimated_positions}}
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time DESC, event_id DESC) = 1
