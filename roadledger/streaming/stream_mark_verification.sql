WITH about AS (SELECT * FROM {{parsed_calls}} WHERE delivery_id <> 0)
SELECT m.event_id, m.delivery_id, m.event_time AS mark_time, count(v.event_id) AS requests,
       min(v.event_time) AS first_request_time
FROM about m
LEFT JOIN about v ON v.kind = 'verify' AND v.delivery_id = m.delivery_id
                 AND v.event_time BETWEEN m.event_time AND m.event_time + INTERVAL 10 MINUTE
WHERE m.kind = 'mark' AND (m.body ->> '$.status') = 'delivered'
GROUP BY ALL
