SELECT f.line_id, g.line_id AS gene_line_id, g.name AS gene_name,
    if(g.line_id NOTNULL, greatest(f.start_pos - g.end_pos, g.start_pos - f.end_pos, 0),
        NULL)::BIGINT
        AS distance
FROM fragments f LEFT JOIN (FROM features WHERE track = 'genes.bed') g USING (chrom)
QUALIFY row_number() OVER (PARTITION BY f.line_id ORDER BY distance, g.line_id) = 1
