WITH timed AS (
    SELECT route_id, date_diff('microsecond', departure_datetime, arrival_datetime) / 6e7 AS minutes,
           if(estimated_duration_hours > 0, estimated_duration_hours * 60, NULL)::DOUBLE AS estimate
    FROM routes JOIN trips USING (route_id)
    WHERE arrival_datetime > departure_datetime
)
SELECT route_id, count(*) AS trips, avg(minutes) AS mean_minutes, median(minutes) AS median_minutes,
       quantile_cont(minutes, 0.9) AS p90_minutes, estimate AS estimated_minutes,
       sum((minutes > estimate)::INT)::BIGINT AS overrun_trips,
       avg(greatest(minutes, estimate) - estimate) AS mean_delay_minutes
FROM timed
GROUP BY route_id, estimate
