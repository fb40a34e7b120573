SELECT d.driver_id, employee_code, first_name, last_name, count(trip_id) AS completed_trips
FROM drivers d LEFT JOIN trips t ON t.driver_id = d.driver_id AND t.status = 'completed'
WHERE d.status = 'active'
GROUP BY ALL
ORDER BY completed_trips DESC, d.driver_id
