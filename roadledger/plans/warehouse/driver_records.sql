-- Each driver's winning record per day. The first of them holds from the beginning of time.
SELECT driver_id, driver,
       if(row_number() OVER (PARTITION BY driver_id ORDER BY effective_date) = 1, DATE '-infinity', effective_date)
           AS since
FROM (
    SELECT driver_id, effective_date, arg_max(driver, update_id) AS driver
    FROM fleet_updates
    WHERE driver_id IS NOT NULL AND driver IS NOT NULL AND effective_date > DATE '1900-01-01'
    GROUP BY 1, 2
    UNION ALL
    SELECT driver_id, DATE '1900-01-01',
           struct_pack(employee_code, first_name, last_name, license_number, license_expiry, phone, hire_date, status)
    FROM drivers
)
