WITH needing AS (
    SELECT vehicle_id, if(license_plate <> '', 'duplicate', 'missing') AS reason, license_plate AS old_plate
    FROM vehicles
    QUALIFY reason = 'missing' OR vehicle_id > min(vehicle_id) OVER (PARTITION BY license_plate)
),
candidates AS (
    SELECT n, chr(65 + (n // 608400 % 26)::INT) || chr(65 + (n // 23400 % 26)::INT) || chr(65 + (n // 900 % 26)::INT)
              || (100 + n % 900) || if(n >= 15818400, '-' || n // 15818400, '') AS license_plate
    FROM (SELECT row_number() OVER () - 1 AS n FROM vehicles)
),
unused AS (
    SELECT license_plate AS new_plate, row_number() OVER (ORDER BY n) AS serial
    FROM candidates ANTI JOIN vehicles USING (license_plate)
)
SELECT * EXCLUDE (serial)
FROM (SELECT *, row_number() OVER (ORDER BY vehicle_id) AS serial FROM needing) JOIN unused USING (serial)
