SELECT driver_id, employee_code, first_name, last_name, license_number, license_expiry
FROM drivers
WHERE license_expiry <= DATE '2026-07-01' + 60
ORDER BY license_expiry, driver_id
