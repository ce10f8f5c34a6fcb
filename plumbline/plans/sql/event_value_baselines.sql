-- Event values by type, with the errors of each type's best constant guesses.
WITH valued AS (
    SELECT coalesce(event_type, 'Missing') AS event_type, value FROM events WHERE isfinite(value)
),
medians AS (SELECT event_type, median(value) AS median_value FROM valued GROUP BY event_type)
SELECT event_type, count(*) AS n_values, avg(value) AS mean_value, median_value,
    stddev_samp(value) AS std_value, min(value) AS min_value, max(value) AS max_value,
    CASE WHEN count(value) < 3 THEN NULL
        WHEN min(value) = max(value) THEN 0
        ELSE skewness(value) END AS skewness,
    avg(abs(value - median_value)) AS baseline_mae,
    stddev_pop(value) AS baseline_rmse
FROM valued JOIN medians USING (event_type)
GROUP BY event_type, median_value
