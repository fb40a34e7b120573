-- A call is checked even if its vehicle cannot be read.
WITH positions AS (
    SELECT * REPLACE (1 AS vehicle_id), vehicle_id AS named_vehicle FROM {{parsed_calls}} WHERE kind = 'deviation'
),
answers AS (
    SELECT *, CASE WHEN NOT list_has_all(given, ['vehicle_id', 'current_location', 'route_id']) THEN 'invalid'
                   WHEN outcome = 'invalid' THEN 'error' ELSE outcome END AS answer,
           if(answer = 'ok', km, NULL) AS answered_km
    FROM {{checked_positions}}
)
SELECT event_id, named_vehicle AS vehicle_id, driver_id, route_id, answer AS outcome,
       round_even(answered_km, 2) AS deviation_km, answered_km > 5 AS is_deviated,
       coalesce(answered_km > 5, false) AS alert_sent, if(answer = 'ok', 5::DOUBLE, NULL) AS threshold_km
FROM answers
