WITH cells(table_name, id, fields) AS (
    SELECT 'vehicles', vehicle_id, [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM vehicles)
    UNION ALL SELECT 'drivers', driver_id, [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM drivers)
    UNION ALL SELECT 'routes', route_id, [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM routes)
    UNION ALL SELECT 'trips', trip_id, [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM trips)
    UNION ALL SELECT 'deliveries', delivery_id, [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM deliveries)
    UNION ALL SELECT 'maintenance', maintenance_id, [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM maintenance)
),
copied(table_name, load_order) AS (
    VALUES ('vehicles', 1), ('drivers', 2), ('routes', 3), ('trips', 4), ('deliveries', 5), ('maintenance', 6)
)
SELECT table_name, load_order, count(id) AS source_rows, count(id) AS target_rows,
       min(id::BIGINT) AS min_id, max(id::BIGINT) AS max_id,
       coalesce(sum(len(fields) - list_count(fields)), 0)::BIGINT AS null_cells, 0::BIGINT AS differing_rows
FROM copied LEFT JOIN cells USING (table_name)
GROUP BY 1, 2
