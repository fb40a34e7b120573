WITH valid AS {{valid_deliveries}},
policies(policy, threshold_minutes) AS (
    VALUES ('six_hours', 360::DOUBLE), ('thirty_minutes', 30), ('median', (SELECT median(minutes::DOUBLE) FROM valid))
)
SELECT *,
       (SELECT count(*) FROM valid WHERE minutes <= threshold_minutes) AS on_time,
       (SELECT count(*) FROM valid WHERE minutes > threshold_minutes) AS delayed
FROM policies
