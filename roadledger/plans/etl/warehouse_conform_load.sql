WITH checked(table_name, row_id, failed_columns) AS (
    SELECT 'vehicles', vehicle_id, concat_ws(',',
        if(length(license_plate) > 20, 'license_plate', NULL), if(length(vehicle_type) > 50, 'vehicle_type', NULL),
        if(length(fuel_type) > 20, 'fuel_type', NULL), if(length(status) > 20, 'status', NULL))
    FROM vehicles
    UNION ALL
    SELECT 'drivers', driver_id, concat_ws(',',
        if(length(employee_code) > 20, 'employee_code', NULL),
        if(length(concat_ws(' ', first_name, last_name)) > 200, 'full_name', NULL),
        if(length(license_number) > 50, 'license_number', NULL), if(length(phone) > 20, 'phone', NULL),
        if(length(status) > 20, 'status', NULL))
    FROM drivers
    UNION ALL
    SELECT 'routes', route_id, concat_ws(',',
        if(length(route_code) > 20, 'route_code', NULL), if(length(origin_city) > 100, 'origin_city', NULL),
        if(length(destination_city) > 100, 'destination_city', NULL))
    FROM routes
    UNION ALL
    SELECT 'deliveries', delivery_id, concat_ws(',',
        if(trip_id IS NULL, 'trip_id', NULL), if(length(tracking_number) > 50, 'tracking_number', NULL),
        if(length(customer_name) > 200, 'customer_name', NULL),
        if(length(delivery_status) > 20, 'delivery_status', NULL))
    FROM deliveries
)
SELECT table_name, row_id, failed_columns = '' AS loaded, failed_columns FROM checked
