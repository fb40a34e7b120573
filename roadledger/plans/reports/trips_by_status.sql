SELECT status, count(*) AS trips
FROM trips
GROUP BY 1
ORDER BY 2 DESC, 1
