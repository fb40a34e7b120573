WITH positions AS (
    SELECT DISTINCT event_id, event_time, vehicle_id, route_id, current_location
    FROM gps_pings
    WHERE current_location.lat <> 0 OR current_location.lon <> 0
),
tied AS (
    SELECT trip_id, event_id, event_time, current_location.lat, current_location.lon, km > 5 AS is_off
    FROM {{checked_positions}} JOIN trips USING (vehicle_id, route_id)
    WHERE outcome = 'ok' AND is_mapped AND event_time BETWEEN departure_datetime AND arrival_datetime
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY departure_datetime DESC, trip_id DESC) = 1
),
legs AS (
    SELECT trip_id, is_off, is_off AND lag(is_off) OVER path AS is_detour,
           111 * sqrt((lat - lag(lat) OVER path) ** 2 + (lon - lag(lon) OVER path) ** 2) AS km,
           epoch(event_time - lag(event_time) OVER path) / 60 AS minutes
    FROM tied
    WINDOW path AS (PARTITION BY trip_id ORDER BY event_time, event_id)
),
totals AS (
    SELECT trip_id, count(*) AS pings, count(*) FILTER (is_off) AS deviated_pings, coalesce(sum(km), 0) AS tracked_km,
           coalesce(sum(km) FILTER (is_detour), 0) AS detour_km,
           coalesce(sum(minutes) FILTER (is_detour), 0) AS detour_minutes
    FROM legs
    GROUP BY trip_id
)
SELECT trip_id, driver_id, pings, deviated_pings, tracked_km, detour_km, detour_minutes,
       fuel_consumed_liters * detour_km / nullif(tracked_km, 0) AS detour_liters,
       CASE WHEN estimated_duration_hours > 0 THEN
           round_even(date_diff('microsecond', departure_datetime, arrival_datetime) / 600000, 0)::BIGINT * 0.01
           - 60 * estimated_duration_hours END::DECIMAL(14, 2) AS overrun_minutes
FROM totals JOIN trips USING (trip_id) LEFT JOIN routes USING (route_id)
