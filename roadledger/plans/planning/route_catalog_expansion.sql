WITH cities AS (SELECT DISTINCT unnest([origin_city, destination_city]) AS city FROM routes),
hub AS (SELECT origin_city FROM routes WHERE origin_city IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
candidates AS (
    SELECT a.city AS origin_city, b.city AS destination_city,
           unnest(if((FROM hub) IN (a.city, b.city), [1, 2, 3], [1, 2])) AS variant,
           (SELECT coalesce(min(distance_km), 500) FROM routes r
            WHERE distance_km > 0 AND (r.origin_city = a.city AND r.destination_city = b.city
                                       OR r.origin_city = b.city AND r.destination_city = a.city)) AS km
    FROM cities a JOIN cities b ON a.city <> b.city
)
SELECT origin_city, destination_city, variant,
       printf('R%03d', row_number() OVER (ORDER BY origin_city, destination_city, variant)) AS route_code,
       km::DECIMAL(10, 2) AS distance_km, km::DOUBLE / 80 AS min_hours, km::DOUBLE / 60 AS max_hours,
       (floor(km / 100) * 15000)::DECIMAL(14, 2) AS toll_cost
FROM candidates
