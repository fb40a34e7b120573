SELECT vehicle_type, count(*) AS vehicles
FROM vehicles
GROUP BY 1
ORDER BY 2 DESC, 1
