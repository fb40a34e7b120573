-- The maintenance plan without the drawn service types.
WITH used AS (
    SELECT vehicle_id, first_trip::DATE AS first_day, greatest(1, trip_count // 20)::INT AS services,
           date_diff('microsecond', first_trip, last_trip) // 86400000000 AS span
    FROM {{vehicle_activity}}
    WHERE first_trip IS NOT NULL
)
SELECT vehicle_id, service_number, services, first_day + (span * service_number // (services + 1))::INT AS planned_date
FROM (SELECT *, unnest(generate_series(1, services))::INT AS service_number FROM used)
