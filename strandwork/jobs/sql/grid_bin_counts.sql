SELECT chrom, bin_no, count(*) AS fragment_count, count(DISTINCT file_path) AS file_count,
    sum(least(end_pos, bin_no * 100 - 1) - greatest(start_pos, bin_no * 100 - 100) + 1)::BIGINT
        AS base_count
FROM (
    SELECT *, unnest(generate_series(start_pos // 100 + 1, end_pos // 100 + 1)) AS bin_no
    FROM fragments
)
GROUP BY ALL
