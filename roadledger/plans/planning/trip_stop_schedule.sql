WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY trip_id ORDER BY delivery_id) - 1)::INT AS stop_index,
           (count(*) OVER (PARTITION BY trip_id))::INT AS stops,
           date_diff('microsecond', departure_datetime, arrival_datetime)::HUGEINT AS micros
    FROM deliveries JOIN trips USING (trip_id) JOIN routes USING (route_id)
    WHERE departure_datetime IS NOT NULL
)
SELECT delivery_id, trip_id, stop_index, stops,
       departure_datetime + to_seconds(
           CASE WHEN micros >= 0 THEN micros * (2 * stop_index + 1) // (2000000::HUGEINT * stops)
                ELSE 900 * (2 * stop_index + 1)::HUGEINT END::BIGINT
       ) AS due_datetime,
       destination_city
FROM numbered
