WITH weeks AS (
    SELECT isoyear(departure_datetime)::INT AS year, week(departure_datetime)::INT AS week, count(*) AS trips
    FROM trips
    WHERE departure_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT *, lag(trips) OVER listed AS previous_trips, lead(trips) OVER listed AS next_trips,
       trips - previous_trips AS change
FROM weeks
WINDOW listed AS (ORDER BY year, week)
ORDER BY year, week
