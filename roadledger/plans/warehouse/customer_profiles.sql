-- The customer dimension without its surrogate key.
WITH named AS (
    SELECT coalesce(customer_name, 'Consumidor Final') AS name, count(*) AS total_deliveries,
           min(delivered_datetime)::DATE AS first_delivery_date,
           first(destination_city ORDER BY delivered_datetime, delivery_id)
               FILTER (delivered_datetime IS NOT NULL) AS city
    FROM deliveries LEFT JOIN trips USING (trip_id) LEFT JOIN routes USING (route_id)
    GROUP BY 1
)
SELECT name AS customer_name, if(c.customer_name IS NULL, 'Individual', c.customer_type) AS customer_type, city,
       first_delivery_date, total_deliveries,
       CASE WHEN total_deliveries >= 35 THEN 'Premium' WHEN total_deliveries >= 25 THEN 'Regular'
            ELSE 'Ocasional' END AS customer_category
FROM named LEFT JOIN customer_types c ON c.customer_name = name
