WITH customers AS (
    SELECT customer_name, count(*) AS deliveries, sum(revenue)::DECIMAL(20, 2) AS revenue
    FROM {{valid_deliveries}}
    GROUP BY 1
)
SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
       (sum(revenue) OVER (ORDER BY revenue DESC))::DOUBLE / sum(revenue) OVER () AS cumulative_share
FROM customers
