-- The driver history without its surrogate key.
WITH changes AS (
    SELECT * FROM {{driver_records}}
    QUALIFY driver IS DISTINCT FROM lag(driver) OVER (PARTITION BY driver_id ORDER BY since)
)
SELECT driver_id, greatest(since, DATE '1900-01-01') AS valid_from, driver.*,
       lead(since) OVER (PARTITION BY driver_id ORDER BY since) AS valid_to, valid_to IS NULL AS is_current
FROM changes
