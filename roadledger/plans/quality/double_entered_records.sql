WITH records(table_name, row_id, record) AS (
    SELECT 'vehicles', vehicle_id, to_json(row(*COLUMNS(* EXCLUDE vehicle_id))) FROM vehicles
    UNION ALL SELECT 'drivers', driver_id, to_json(row(*COLUMNS(* EXCLUDE driver_id))) FROM drivers
    UNION ALL SELECT 'routes', route_id, to_json(row(*COLUMNS(* EXCLUDE route_id))) FROM routes
    UNION ALL SELECT 'trips', trip_id, to_json(row(*COLUMNS(* EXCLUDE trip_id))) FROM trips
    UNION ALL SELECT 'deliveries', delivery_id, to_json(row(*COLUMNS(* EXCLUDE delivery_id))) FROM deliveries
    UNION ALL SELECT 'maintenance', maintenance_id, to_json(row(*COLUMNS(* EXCLUDE maintenance_id))) FROM maintenance
)
SELECT table_name, row_id, min(row_id) OVER alike AS original_id, count(*) OVER alike AS entries
FROM records
WINDOW alike AS (PARTITION BY table_name, record)
QUALIFY row_id != original_id
