WITH winners AS (
    SELECT DISTINCT sample_uuid, f.line_id, g.name AS gene_name,
        least(f.end_pos, g.end_pos)::BIGINT - greatest(f.start_pos, g.start_pos) + 1 AS shared
    FROM sample_fragments f JOIN features g USING (chrom, strand)
    WHERE g.track = 'genes.bed' AND strand IN ('+', '-') AND 2 * shared >= f.span
    QUALIFY shared = max(shared) OVER (PARTITION BY sample_uuid, f.line_id)
)
SELECT sample_uuid, gene_name, count(*) FILTER (rivals = 1) AS assigned_count,
    count(*) FILTER (rivals > 1) AS ambiguous_count
FROM (SELECT *, count(*) OVER (PARTITION BY sample_uuid, line_id) AS rivals FROM winners)
GROUP BY ALL
