SELECT chrom, (position - 1) // 1000 * 1000 + 1 AS window_start, count(*)::INTEGER AS base_count,
    count(*) FILTER (NOT contains('ACGTacgt', letter))::INTEGER AS unknown_count,
    count(*) FILTER (letter BETWEEN 'a' AND 'z')::INTEGER AS masked_count,
    count(*) FILTER (starts_with(ahead, 'CG'))::INTEGER AS cpg_count,
    count(*) FILTER (contains('CGcg', letter)) / nullif(base_count - unknown_count, 0) AS gc_share
FROM genome_positions GROUP BY 1, 2
