WITH flagged AS (
    SELECT *, start_pos > max(end_pos) OVER (
        PARTITION BY sample_uuid, chrom ORDER BY start_pos, line_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS opens
    FROM sample_fragments
)
SELECT sample_uuid, chrom, min(start_pos) AS start_pos, max(end_pos) AS end_pos,
    count(*) AS fragment_count
FROM (
    SELECT *, count(*) FILTER (opens)
        OVER (PARTITION BY sample_uuid, chrom ORDER BY start_pos, line_id) AS island
    FROM flagged
)
GROUP BY sample_uuid, chrom, island
