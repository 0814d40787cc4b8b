WITH scores AS (
    SELECT chrom, position,
        count(*) FILTER (start_pos <= position - 60 AND position + 59 <= end_pos) AS spanning,
        2 * spanning - count(*) AS score
    FROM (
        SELECT *, unnest(generate_series(start_pos - 59, end_pos::BIGINT + 60)) AS position
        FROM fragments WHERE span BETWEEN 120 AND 180
    )
    GROUP BY chrom, position
),
protected AS (
    SELECT chrom, position, coalesce(score, 0) AS protection
    FROM genome_positions LEFT JOIN scores USING (chrom, position)
    QUALIFY spanning > 0 AND protection > median(protection) OVER (
        PARTITION BY chrom ORDER BY position ROWS BETWEEN 500 PRECEDING AND 500 FOLLOWING
    )
),
calls AS (
    SELECT chrom, min(position) AS start_pos, max(position) AS end_pos,
        first(position ORDER BY protection DESC, position) AS summit_pos,
        max(protection) AS max_protection
    FROM (
        SELECT *, position - row_number() OVER (PARTITION BY chrom ORDER BY position) AS run
        FROM protected
    )
    GROUP BY chrom, run HAVING count(*) BETWEEN 50 AND 150
)
SELECT *, summit_pos - lag(summit_pos) OVER (PARTITION BY chrom ORDER BY start_pos) AS spacing
FROM calls
