WITH runs(run_time) AS (VALUES (TIMESTAMP '2026-05-15 02:00'), ('2026-06-15 02:00'), ('2026-07-01 02:00'))
SELECT delivery_id, epoch(run_time)::BIGINT AS etl_batch_id, run_time AS etl_timestamp,
       minutes AS delivery_time_minutes, run_median AS batch_median_minutes, minutes <= run_median AS is_on_time
FROM {{replayed_facts}}
