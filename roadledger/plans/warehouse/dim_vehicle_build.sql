SELECT vehicle_id, vehicle_id AS vehicle_key, license_plate, vehicle_type, capacity_kg, fuel_type, acquisition_date,
       (date_diff('month', acquisition_date, DATE '2026-07-01') - (day(acquisition_date) > 1)::INT)::INT AS age_months,
       status,
       (SELECT max(maintenance_date) FROM maintenance m
        WHERE m.vehicle_id = v.vehicle_id AND maintenance_date <= DATE '2026-07-01') AS last_maintenance_date,
       DATE '1900-01-01' AS valid_from, NULL::DATE AS valid_to, true AS is_current
FROM vehicles v
