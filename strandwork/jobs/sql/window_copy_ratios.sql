WITH counts AS (
    SELECT sample_uuid, chrom, ((midpoint - 1) // 5000 * 5000 + 1)::INTEGER AS window_start,
        count(*) AS found
    FROM sample_fragments GROUP BY ALL
),
cells AS (
    SELECT *, coalesce(found, 0) AS fragment_count, fragment_count / sample_size AS share
    FROM (
        FROM (SELECT sample_uuid, sum(found) AS sample_size FROM counts GROUP BY ALL),
            (SELECT DISTINCT chrom, window_start FROM counts)
    )
    LEFT JOIN counts USING (sample_uuid, chrom, window_start)
),
medians AS (
    SELECT chrom, window_start, median(share) AS control_median
    FROM cells JOIN sample_labels USING (sample_uuid) WHERE diagnosis = 'control' GROUP BY ALL
)
SELECT sample_uuid, chrom, window_start, fragment_count, control_median,
    share / control_median AS copy_ratio
FROM cells JOIN medians USING (chrom, window_start) WHERE control_median > 0
