SELECT arrival_datetime::DATE AS full_date, f.customer_name, coalesce(c.customer_type, 'Individual') AS customer_type,
       package_weight_kg, delivery_status, revenue AS revenue_per_delivery
FROM {{valid_deliveries}} f LEFT JOIN customer_types c ON c.customer_name = f.customer_name
WHERE c.customer_name IS NULL OR c.customer_type <> 'Gobierno'
