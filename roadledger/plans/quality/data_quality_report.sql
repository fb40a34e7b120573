WITH checks(check_name) AS (
    VALUES ('orphan_trips'), ('orphan_deliveries'), ('reversed_trips'), ('overloaded_trips'), ('missing_tracking')
)
SELECT check_name, count(row_id) AS violations, violations = 0 AS passed, bool_and(passed) OVER () AS all_passed
FROM checks LEFT JOIN {{quality_violation_rows}} USING (check_name)
GROUP BY 1
