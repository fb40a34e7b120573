SELECT event_id,
       CASE WHEN NOT list_contains(given, 'delivery_id') THEN 'invalid' WHEN c.delivery_id IS NULL THEN 'error'
            WHEN s.delivery_id IS NULL THEN 'not_found' ELSE 'ok' END AS outcome,
       nullif(c.delivery_id, 0) AS delivery_id, tracking_number, status, delivered_datetime,
       coalesce(status = 'delivered', false) AS is_completed
FROM {{parsed_calls}} c LEFT JOIN deliveries_status s ON s.delivery_id = nullif(c.delivery_id, 0)
WHERE kind = 'verify'
