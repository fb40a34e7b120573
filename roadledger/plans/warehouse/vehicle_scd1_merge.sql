WITH states AS (
    SELECT vehicle_id, first(vehicle ORDER BY effective_date DESC, update_id DESC) AS merged,
           first(vehicle) FILTER (update_id IS NULL) AS original
    FROM {{vehicle_records}}
    GROUP BY 1
)
SELECT vehicle_id, vehicle_id AS vehicle_key, merged.*,
       CASE WHEN original IS NULL THEN 'inserted' WHEN original IS DISTINCT FROM merged THEN 'updated'
            ELSE 'unchanged' END AS action
FROM states
