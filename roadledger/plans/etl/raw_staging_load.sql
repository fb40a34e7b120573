SELECT event_id, TIMESTAMP '2026-07-01 02:00' AS load_timestamp, body IS NOT NULL AS staged,
       if(json_type(body) = 'OBJECT', len(json_keys(body)), NULL)::INT AS field_count,
       if(json_type(body, '$.tracking_number') = 'VARCHAR', body ->> '$.tracking_number', NULL) AS tracking_number,
       if(json_type(body, '$.device.app') = 'VARCHAR', body ->> '$.device.app', NULL) AS app_version,
       current_location.lat
FROM {{parsed_calls}}
