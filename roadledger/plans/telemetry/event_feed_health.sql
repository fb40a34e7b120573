WITH arrivals AS (
    SELECT 'gps_pings' AS feed, event_id, event_time, received_at FROM gps_pings
    UNION ALL SELECT 'app_events', event_id, event_time, received_at FROM app_events
)
SELECT feed, event_time::DATE AS day, count(DISTINCT event_id) AS events, count(*) - events AS repeats,
       count(DISTINCT event_id) FILTER (received_at > event_time + INTERVAL 10 MINUTE) AS late_events,
       max(epoch_us(received_at) - epoch_us(event_time)) / 60e6 AS longest_delay_minutes
FROM arrivals
GROUP BY feed, day
