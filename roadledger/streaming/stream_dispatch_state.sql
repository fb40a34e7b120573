WITH calls AS (
    SELECT event_id, event_time, current_location.lat, current_location.lon FROM {{parsed_calls}}
),
reports AS (
    SELECT vehicle_id, 'gps' AS feed, event_id, event_time, lat, lon, distance_remaining_km, eta
    FROM {{stream_vehicle_tracking}}
    UNION ALL
    SELECT vehicle_id, 'app', event_id, event_time, lat, lon, distance_remaining_km, eta
    FROM {{app_eta_responses}} JOIN calls USING (event_id)
    WHERE outcome = 'ok'
),
latest AS (
    FROM reports
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time DESC, feed = 'gps' DESC, event_id DESC) = 1
),
alerts AS (
    SELECT vehicle_id, count(*) FILTER (is_ping) AS gps_alerts, count(*) FILTER (NOT is_ping) AS app_alerts
    FROM (SELECT vehicle_id, true AS is_ping FROM {{stream_deviation_alerts}}
          UNION ALL SELECT vehicle_id, false FROM {{app_deviation_responses}} WHERE alert_sent)
    GROUP BY vehicle_id
)
SELECT vehicle_id, feed, event_id, event_time, lat, lon, distance_remaining_km, eta,
       coalesce(gps_alerts, 0) AS gps_alerts, coalesce(app_alerts, 0) AS app_alerts,
       coalesce(gps_alerts + app_alerts, 0) AS messages
FROM latest FULL JOIN alerts USING (vehicle_id)
