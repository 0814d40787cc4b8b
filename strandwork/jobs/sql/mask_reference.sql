WITH masked AS (
    SELECT chrom, row_no, i, line_text[i] AS letter, EXISTS (
        FROM features e
        WHERE e.track = 'exclusions.bed' AND e.chrom = g.chrom
            AND g.start_pos + i - 1 BETWEEN e.start_pos AND e.end_pos
    ) AS is_excluded
    FROM (SELECT *, unnest(generate_series(1, length(line_text))) AS i FROM genome_lines) g
)
SELECT chrom, row_no,
    coalesce(string_agg(if(is_excluded, 'N', letter), '' ORDER BY i), '') AS bases,
    count(*) FILTER (is_excluded)::INTEGER AS excluded_count
FROM genome_lines LEFT JOIN masked USING (chrom, row_no) GROUP BY ALL
