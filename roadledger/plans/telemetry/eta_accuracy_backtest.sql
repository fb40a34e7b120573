WITH positions AS (SELECT DISTINCT * FROM gps_pings),
errors AS (
    SELECT route_id, trip_id, km / speed * 60 - date_diff('microsecond', event_time, arrival_datetime) / 6e7 AS error
    FROM {{estimated_positions}} JOIN trips USING (vehicle_id, route_id)
    WHERE isfinite(speed) AND speed > 0 AND event_time BETWEEN departure_datetime AND arrival_datetime
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY departure_datetime DESC, trip_id DESC) = 1
)
SELECT route_id, count(*) AS pings, count(DISTINCT trip_id) AS trips, avg(error) AS mean_error_minutes,
       median(abs(error)) AS median_abs_error_minutes, avg((abs(error) <= 30)::INT) AS within_30_share
FROM errors
GROUP BY 1
