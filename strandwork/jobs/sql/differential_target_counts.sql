WITH by_group AS (
    SELECT target_line_id, target_name, diagnosis, avg(per_million) AS mean,
        var_samp(per_million) / count(*) AS squared_error
    FROM target_counts JOIN sample_labels USING (sample_uuid) GROUP BY ALL
)
SELECT target_line_id, target_name, a.mean AS case_mean, b.mean AS control_mean,
    log2((a.mean + 1) / (b.mean + 1)) AS log2_fold_change,
    (a.mean - b.mean) / nullif(sqrt(a.squared_error + b.squared_error), 0) AS t_statistic
FROM (FROM by_group WHERE diagnosis = 'case') a
FULL JOIN (FROM by_group WHERE diagnosis = 'control') b USING (target_line_id, target_name)
