WITH positions AS (SELECT DISTINCT * FROM gps_pings)
SELECT event_id, 'DEV-' || event_id AS alert_id, vehicle_id, driver_id, route_id, round_even(km, 2) AS deviation_km,
       current_location.lat, current_location.lon, event_time, 'ROUTE_DEVIATION' AS alert_type
FROM {{checked_positions}}
WHERE km > 5
