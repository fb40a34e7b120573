WITH weeks AS (
    SELECT year(departure_datetime)::INT AS year, week(departure_datetime)::INT AS week, count(*) AS trips
    FROM trips
    GROUP BY ALL
)
SELECT *, lag(trips) OVER (ORDER BY year, week) AS previous_trips, trips - previous_trips AS change
FROM weeks
ORDER BY year, week
