WITH valid AS {{valid_deliveries}},
members(dimension, member_id, status, customer_name, customer_type) AS (
    SELECT 'dim_customer', 1, NULL, 'Consumidor Final', 'Individual' FROM valid
    UNION SELECT 'dim_vehicle', vehicle_id, 'Activo', NULL, NULL FROM valid
    UNION SELECT 'dim_driver', driver_id, 'Activo', NULL, NULL FROM valid
    UNION SELECT 'dim_route', route_id, NULL, NULL, NULL FROM valid
)
SELECT * FROM members WHERE member_id IS NOT NULL
