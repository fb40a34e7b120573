WITH served AS (
    SELECT d.customer_name, if(c.customer_name IS NULL, 'Individual', c.customer_type) AS customer_type,
           date_trunc('month', min(delivered_datetime) OVER (PARTITION BY d.customer_name))::DATE AS cohort_month,
           date_diff('month', cohort_month, delivered_datetime)::INT AS months_since
    FROM deliveries d LEFT JOIN customer_types c ON c.customer_name = d.customer_name
    WHERE delivery_status = 'delivered' AND delivered_datetime IS NOT NULL AND d.customer_name <> ''
)
SELECT customer_type, cohort_month, months_since, count(DISTINCT customer_name) AS active_customers,
       first(active_customers) OVER (PARTITION BY customer_type, cohort_month ORDER BY months_since) AS cohort_size,
       active_customers / cohort_size AS retention
FROM served
GROUP BY 1, 2, 3
