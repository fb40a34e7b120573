WITH slots AS (
    SELECT trip_id, route_id, row_number() OVER (ORDER BY departure_datetime, trip_id) - 1 AS slot,
           TIMESTAMP '2024-07-01' + to_seconds(slot * 730 * 86400 // count(*) OVER ()) AS planned_departure
    FROM trips
    WHERE departure_datetime IS NOT NULL
),
projected AS (
    SELECT *, planned_departure + to_seconds((estimated_duration_hours * 3600)::BIGINT) AS arrival,
           estimated_duration_hours > 0 AND arrival < TIMESTAMP '2026-07-01' AS arrives
    FROM slots LEFT JOIN routes USING (route_id)
)
SELECT trip_id, slot, planned_departure, if(arrives, arrival, NULL) AS planned_arrival,
       if(arrives, 'completed', 'in_progress') AS planned_status
FROM projected
