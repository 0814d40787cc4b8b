WITH windows AS (
    SELECT sample_uuid, chrom, ((midpoint - 1) // 5000 * 5000 + 1)::INTEGER AS window_start,
        count(*) AS fragment_count, count(*) FILTER (span <= 150) AS short_count
    FROM sample_fragments f
    WHERE NOT EXISTS (
        FROM features e
        WHERE e.track = 'exclusions.bed' AND e.chrom = f.chrom
            AND e.start_pos <= f.end_pos AND f.start_pos <= e.end_pos
    )
    GROUP BY ALL
)
SELECT *, (short_count / fragment_count)
    / (nullif(sum(short_count) OVER whole, 0) / sum(fragment_count) OVER whole) AS relative_share
FROM windows
WINDOW whole AS (PARTITION BY sample_uuid)
