WITH needing AS (
    SELECT delivery_id, if(tracking_number <> '', 'duplicate', 'missing') AS reason,
           tracking_number AS old_tracking_number
    FROM deliveries
    QUALIFY reason = 'missing' OR delivery_id > min(delivery_id) OVER (PARTITION BY tracking_number)
)
SELECT *, printf('GX2026%08d', row_number() OVER (ORDER BY delivery_id)) AS new_tracking_number FROM needing
