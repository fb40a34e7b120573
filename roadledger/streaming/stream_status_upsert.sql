WITH marks AS (
    SELECT delivery_id,
           if(json_type(body, '$.tracking_number') = 'VARCHAR', body ->> '$.tracking_number', NULL) AS tracking_number,
           body ->> '$.status' AS status,
           try_cast(regexp_extract(body ->> '$.delivered_datetime', '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d$')
                    AS TIMESTAMP) AS delivered_datetime,
           event_id AS last_event_id
    FROM {{parsed_calls}}
    WHERE kind = 'mark' AND delivery_id <> 0 AND json_type(body, '$.status') = 'VARCHAR' AND status <> ''
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT * FROM marks
UNION ALL
SELECT *, NULL FROM deliveries_status ANTI JOIN marks USING (delivery_id)
