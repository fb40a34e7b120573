WITH made AS (
    SELECT hour(delivered_datetime)::INT AS hour, dayname(delivered_datetime) AS day
    FROM deliveries
    WHERE delivery_status = 'delivered' AND delivered_datetime IS NOT NULL
)
SELECT hour,
       count(*) FILTER (day = 'Monday') AS monday,
       count(*) FILTER (day = 'Tuesday') AS tuesday,
       count(*) FILTER (day = 'Wednesday') AS wednesday,
       count(*) FILTER (day = 'Thursday') AS thursday,
       count(*) FILTER (day = 'Friday') AS friday,
       count(*) FILTER (day = 'Saturday') AS saturday,
       count(*) FILTER (day = 'Sunday') AS sunday
FROM made
GROUP BY hour
ORDER BY hour
