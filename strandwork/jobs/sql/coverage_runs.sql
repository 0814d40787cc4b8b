WITH changes AS (
    SELECT sample_uuid, chrom, position, sum(step) AS change
    FROM (
        SELECT *, unnest([start_pos, end_pos::BIGINT + 1]) AS position, unnest([1, -1]) AS step
        FROM sample_fragments
    )
    GROUP BY ALL HAVING change <> 0
),
runs AS MATERIALIZED (
    SELECT *, lead(position) OVER along - 1 AS last_position, sum(change) OVER along AS depth
    FROM changes
    WINDOW along AS (PARTITION BY sample_uuid, chrom ORDER BY position)
    QUALIFY depth > 0
)
SELECT sample_uuid, chrom, position::INTEGER AS start_pos, last_position::INTEGER AS end_pos,
    depth::BIGINT AS depth
FROM runs
