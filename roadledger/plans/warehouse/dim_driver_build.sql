WITH flagged AS (SELECT driver_id, minutes <= median(minutes::DOUBLE) OVER () AS on_time FROM {{valid_deliveries}}),
shares AS (SELECT driver_id, count(*) FILTER (on_time) / count(*) AS share FROM flagged GROUP BY 1)
SELECT driver_id, employee_code, concat_ws(' ', first_name, last_name) AS full_name, license_number,
       license_expiry, phone, hire_date,
       (date_diff('month', hire_date, DATE '2026-07-01') - (day(hire_date) > 1)::INT)::INT AS experience_months,
       status, share AS on_time_share,
       CASE WHEN share >= 0.6 THEN 'Alto' WHEN share >= 0.4 THEN 'Medio' WHEN share >= 0 THEN 'Bajo' END
           AS performance_category
FROM drivers LEFT JOIN shares USING (driver_id)
