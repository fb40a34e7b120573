-- Every record a vehicle has had; the operational row is the oldest.
SELECT vehicle_id, vehicle, effective_date, update_id, received_at
FROM fleet_updates
WHERE vehicle_id IS NOT NULL AND vehicle IS NOT NULL AND effective_date IS NOT NULL
UNION ALL
SELECT vehicle_id, struct_pack(license_plate, vehicle_type, capacity_kg, fuel_type, acquisition_date, status),
       NULL, NULL, TIMESTAMP '-infinity'
FROM vehicles
