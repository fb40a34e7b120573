WITH rules(kind, required) AS (
    VALUES ('verify', ['delivery_id']), ('eta', ['vehicle_id', 'current_location', 'destination']),
           ('deviation', ['vehicle_id', 'current_location', 'route_id'])
)
SELECT event_id, kind, coalesce(json_type(body) = 'OBJECT', false) AS is_object,
       coalesce(array_to_string([name FOR name IN required IF NOT list_contains(given, name)], ','), '')
           AS missing_fields,
       if(list_has_all(given, required), 'ok', 'invalid') AS outcome
FROM {{parsed_calls}} JOIN rules USING (kind)
