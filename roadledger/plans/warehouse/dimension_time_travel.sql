WITH states AS (
    SELECT vehicle_id,
           first(vehicle ORDER BY effective_date DESC, update_id DESC)
               FILTER (received_at < TIMESTAMP '2026-05-15 02:00') AS earlier,
           first(vehicle ORDER BY effective_date DESC, update_id DESC)
               FILTER (received_at < TIMESTAMP '2026-07-01 02:00') AS later
    FROM {{vehicle_records}}
    GROUP BY 1
)
SELECT vehicle_id, earlier.license_plate, earlier.capacity_kg, earlier.status, later.status AS current_status,
       earlier IS DISTINCT FROM later AS changed_since
FROM states
WHERE earlier IS NOT NULL
