-- Support is constant between two neighbouring fragment boundaries.
WITH cuts AS (
    SELECT *, row_number() OVER along AS cut_no, lead(position) OVER along - 1 AS last_position
    FROM (
        SELECT DISTINCT chrom, unnest([start_pos, end_pos::BIGINT + 1]) AS position
        FROM sample_fragments
    )
    WINDOW along AS (PARTITION BY chrom ORDER BY position)
),
supported AS (
    SELECT chrom, cut_no, position, last_position, count(DISTINCT sample_uuid) AS support
    FROM cuts JOIN sample_fragments USING (chrom) WHERE position BETWEEN start_pos AND end_pos
    GROUP BY ALL HAVING 2 * support >= (SELECT count(DISTINCT sample_uuid) FROM sample_fragments)
)
SELECT chrom, min(position)::INTEGER AS start_pos, max(last_position)::INTEGER AS end_pos,
    max(support) AS max_samples,
    first(position ORDER BY support DESC, position)::INTEGER AS summit_pos
FROM (SELECT *, cut_no - row_number() OVER (PARTITION BY chrom ORDER BY cut_no) AS run
    FROM supported)
GROUP BY chrom, run
