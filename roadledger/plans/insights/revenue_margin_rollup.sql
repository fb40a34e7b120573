WITH facts AS (
    SELECT date_trunc('month', arrival_datetime)::DATE AS month, destination_city, revenue AS earned, cost AS spent
    FROM {{valid_deliveries}} LEFT JOIN routes USING (route_id)
)
SELECT ['month_city', 'month', 'city', 'total'][grouping(month, destination_city) + 1] AS level, month,
       destination_city, count(*) AS deliveries, sum(earned)::DECIMAL(20, 2) AS revenue,
       sum(spent)::DECIMAL(20, 2) AS cost, sum(earned - spent)::DECIMAL(20, 2) AS margin
FROM facts
GROUP BY CUBE (month, destination_city)
HAVING count(*) > 0
