WITH RECURSIVE direct AS (
    SELECT origin_city, destination_city, min(distance_km) AS direct_km
    FROM routes
    WHERE origin_city <> destination_city AND distance_km > 0
    GROUP BY ALL
),
-- The shortest walk of each number of legs; a chain never needs more legs than there are origins.
walks AS (
    SELECT origin_city, destination_city, direct_km::DECIMAL(14, 2) AS distance_km, 1 AS legs FROM direct
    UNION ALL
    SELECT w.origin_city, d.destination_city, min(w.distance_km + d.direct_km)::DECIMAL(14, 2), w.legs + 1
    FROM walks w JOIN direct d ON d.origin_city = w.destination_city AND d.destination_city <> w.origin_city
    WHERE w.legs < (SELECT count(DISTINCT origin_city) FROM direct)
    GROUP BY 1, 2, 4
)
SELECT * FROM walks LEFT JOIN direct USING (origin_city, destination_city)
QUALIFY row_number() OVER (PARTITION BY origin_city, destination_city ORDER BY distance_km, legs) = 1
