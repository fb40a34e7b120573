WITH spans AS (
    SELECT departure_datetime AS began,
           coalesce(arrival_datetime, CASE WHEN lower(trim(status)) = 'in_progress'
                    AND departure_datetime >= TIMESTAMP '2026-06-29' THEN TIMESTAMP '2026-07-01' END) AS ended
    FROM trips
    WHERE ended > began AND lower(trim(status)) IS DISTINCT FROM 'cancelled'
),
moments AS (
    SELECT began AS moment FROM spans
    UNION SELECT unnest(generate_series(began::DATE, ended::DATE, INTERVAL 1 DAY)) FROM spans
),
levels AS (
    SELECT moment, count(*) FILTER (began = moment) AS started, count(*) AS under_way
    FROM moments JOIN spans ON began <= moment AND moment < ended
    GROUP BY moment
)
SELECT moment::DATE AS day, sum(started)::BIGINT AS departures, max(under_way) AS peak_trips,
       first(moment ORDER BY under_way DESC, moment) AS peak_time
FROM levels
GROUP BY day
