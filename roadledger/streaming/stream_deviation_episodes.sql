WITH positions AS (SELECT DISTINCT * FROM gps_pings),
deviating AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY vehicle_id, route_id ORDER BY event_time) AS gap
    FROM {{checked_positions}}
    WHERE is_mapped AND km > 5
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTE) OVER (PARTITION BY vehicle_id, route_id ORDER BY event_time)
                  AS episode
    FROM deviating
)
SELECT vehicle_id, route_id, min(event_time) AS episode_start, max(event_time) AS episode_end, count(*) AS pings,
       max(km) AS max_deviation_km
FROM numbered
GROUP BY vehicle_id, route_id, episode
