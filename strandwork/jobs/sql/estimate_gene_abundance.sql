WITH RECURSIVE fits AS MATERIALIZED (
    SELECT sample_uuid, f.line_id, g.line_id AS gene_line_id, g.span
    FROM sample_fragments f JOIN features g USING (chrom)
    WHERE g.track = 'genes.bed' AND g.start_pos <= f.start_pos AND f.end_pos <= g.end_pos
),
estimates AS (
    SELECT 0 AS iteration, sample_uuid, gene_line_id, count(*) AS fitting_count,
        1::DOUBLE AS abundance
    FROM fits GROUP BY sample_uuid, gene_line_id
    UNION ALL
    SELECT iteration + 1, sample_uuid, gene_line_id, count(*), sum(weight)
    FROM (
        SELECT iteration, sample_uuid, gene_line_id,
            abundance / span / sum(abundance / span) OVER (PARTITION BY sample_uuid, line_id)
                AS weight
        FROM fits JOIN estimates USING (sample_uuid, gene_line_id) WHERE iteration < 10
    )
    GROUP BY iteration, sample_uuid, gene_line_id
)
SELECT * EXCLUDE (iteration) FROM estimates WHERE iteration = 10
