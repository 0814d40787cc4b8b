WITH depths AS (
    SELECT chrom, position, count(*) AS depth
    FROM (
        SELECT chrom, unnest(generate_series(start_pos, least(end_pos, chrom_length))) AS position
        FROM fragments JOIN chromosomes USING (chrom)
    )
    GROUP BY ALL
)
SELECT chrom, min(position) AS start_pos, max(position) AS end_pos,
    count(*) FILTER (depth IS NULL) AS uncovered_bases
FROM (
    SELECT *, position - row_number() OVER (PARTITION BY chrom ORDER BY position) AS run
    FROM genome_positions LEFT JOIN depths USING (chrom, position) WHERE coalesce(depth, 0) < 3
)
GROUP BY chrom, run
