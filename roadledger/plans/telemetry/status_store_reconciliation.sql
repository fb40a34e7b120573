SELECT coalesce(d.delivery_id, s.delivery_id) AS delivery_id,
       CASE WHEN d.delivery_id IS NULL THEN 'unknown_delivery'
            WHEN s.delivery_id IS NULL THEN if(scheduled_datetime >= TIMESTAMP '2026-03-23', 'missing_in_store', NULL)
            WHEN delivery_status IS DISTINCT FROM status THEN 'status_differs'
            WHEN d.delivered_datetime IS DISTINCT FROM s.delivered_datetime THEN 'time_differs'
            WHEN d.tracking_number IS DISTINCT FROM s.tracking_number THEN 'tracking_differs' END AS problem,
       delivery_status, status AS store_status
FROM deliveries d FULL JOIN deliveries_status s ON s.delivery_id = d.delivery_id
WHERE problem IS NOT NULL
