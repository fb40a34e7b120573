WITH positions AS (SELECT DISTINCT * FROM gps_pings)
SELECT event_id, vehicle_id, route_id, outcome, round_even(km, 2) AS deviation_km, km > 5 AS is_deviated
FROM {{checked_positions}}
