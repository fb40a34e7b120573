"""Declared schemas of the source tables. The first column of each table is its ID column."""

POINT_TYPE = "struct<lat: double, lon: double>"

_VEHICLE_FIELDS = """
    license_plate string, vehicle_type string, capacity_kg decimal(10,2), fuel_type string,
    acquisition_date date, status string"""

_DRIVER_FIELDS = """
    employee_code string, first_name string, last_name string, license_number string,
    license_expiry date, phone string, hire_date date, status string"""

_EVENT_FIELDS = "event_id bigint, event_time timestamp_ntz, received_at timestamp_ntz"

SCHEMAS = {
    "vehicles": f"vehicle_id bigint, {_VEHICLE_FIELDS}",
    "drivers": f"driver_id bigint, {_DRIVER_FIELDS}",
    "routes": """
        route_id bigint, route_code string, origin_city string, destination_city string,
        distance_km decimal(10,2), estimated_duration_hours decimal(5,2), toll_cost decimal(10,2)""",
    "trips": """
        trip_id bigint, vehicle_id bigint, driver_id bigint, route_id bigint,
        departure_datetime timestamp_ntz, arrival_datetime timestamp_ntz,
        fuel_consumed_liters decimal(10,2), total_weight_kg decimal(10,2), status string""",
    "deliveries": """
        delivery_id bigint, trip_id bigint, tracking_number string, customer_name string,
        delivery_address string, package_weight_kg decimal(10,2), scheduled_datetime timestamp_ntz,
        delivered_datetime timestamp_ntz, delivery_status string, recipient_signature boolean""",
    "maintenance": """
        maintenance_id bigint, vehicle_id bigint, maintenance_date date, maintenance_type string,
        description string, cost decimal(10,2), next_maintenance_date date, performed_by string""",
    "customer_types": "customer_name string, customer_type string",
    "fleet_updates": f"""
        update_id bigint, received_at timestamp_ntz, effective_date date,
        vehicle_id bigint, vehicle struct<{_VEHICLE_FIELDS}>,
        driver_id bigint, driver struct<{_DRIVER_FIELDS}>""",
    "deliveries_status": """
        delivery_id bigint, tracking_number string, status string, delivered_datetime timestamp_ntz""",
    "routes_waypoints": f"route_id bigint, waypoints array<{POINT_TYPE}>",
    "gps_pings": f"""
        {_EVENT_FIELDS}, vehicle_id bigint, driver_id bigint, route_id bigint,
        current_location {POINT_TYPE}, destination {POINT_TYPE}, current_speed_kmh double""",
    "app_events": f"{_EVENT_FIELDS}, kind string, payload string",
}

# Tables of the operational database in foreign-key order (parents before children).
OPERATIONAL_TABLES = (
    "vehicles",
    "drivers",
    "routes",
    "trips",
    "deliveries",
    "maintenance",
)
