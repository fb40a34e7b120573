-- Each valid delivery with the record of its driver on that day, without the version's surrogate key.
SELECT delivery_id, arrival_datetime::DATE AS event_date, f.driver_id, driver.status, driver.license_number,
       driver.license_expiry, driver.license_expiry < event_date AS license_expired
FROM {{valid_deliveries}} f
LEFT JOIN {{driver_records}} r ON r.driver_id = f.driver_id AND since <= arrival_datetime::DATE
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY since DESC) = 1
