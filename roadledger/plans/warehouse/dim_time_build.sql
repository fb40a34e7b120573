SELECT strftime(t, '%H%M')::INT AS time_key, hour(t)::INT AS hour, minute(t)::INT AS minute, 0 AS second,
       ['Madrugada', 'Mañana', 'Tarde', 'Noche'][hour(t) // 6 + 1] AS time_of_day,
       strftime(t, '%H:%M') AS hour_24, strftime(t, '%I:%M %p') AS hour_12, strftime(t, '%p') AS am_pm,
       hour(t) BETWEEN 8 AND 17 AS is_business_hour,
       'Turno ' || ((hour(t) + 18) % 24 // 8 + 1) AS shift,
       (SELECT count(*) FROM trips WHERE strftime(departure_datetime, '%H%M') = strftime(t, '%H%M')) AS departures
FROM range(TIMESTAMP '2000-01-01', TIMESTAMP '2000-01-02', INTERVAL 1 MINUTE) minutes(t)
