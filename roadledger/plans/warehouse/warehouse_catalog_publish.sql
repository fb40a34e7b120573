SELECT 'fact_deliveries' AS object_name, 'table' AS kind, count(*) AS row_count,
       sum(20000 + 500 * package_weight_kg)::DECIMAL(20, 2) AS total_revenue
FROM {{valid_deliveries}}
UNION ALL SELECT 'dim_date', 'table', count(*), NULL FROM {{dim_date_build}}
UNION ALL SELECT 'dim_time', 'table', 1440, NULL
UNION ALL SELECT 'dim_vehicle', 'table', count(*), NULL FROM vehicles
UNION ALL SELECT 'dim_driver', 'table', count(*), NULL FROM drivers
UNION ALL SELECT 'dim_route', 'table', count(*), NULL FROM routes
UNION ALL SELECT 'dim_customer', 'table', count(*), NULL FROM {{customer_profiles}}
UNION ALL SELECT 'v_operations_deliveries', 'view', count(*), NULL FROM {{operations_deliveries_view}}
UNION ALL SELECT 'v_sales_deliveries', 'view', count(*), sum(revenue_per_delivery)::DECIMAL(20, 2)
FROM {{sales_deliveries_view}}
