WITH windows AS MATERIALIZED (
    SELECT chrom, start_pos, upper(letters[start_pos : start_pos + 199]) AS bases,
        len(string_split(bases, 'C')) - 1 AS c, len(string_split(bases, 'G')) - 1 AS g,
        len(string_split(bases, 'CG')) - 1 AS cpg
    FROM (SELECT *, unnest(generate_series(1, chrom_length - 199, 50)) AS start_pos
        FROM chromosomes)
),
rich AS (
    SELECT chrom, start_pos, cpg * 200 / (c * g) AS ratio,
        start_pos - lag(start_pos) OVER (PARTITION BY chrom ORDER BY start_pos) > 200 AS opens
    FROM windows WHERE 2 * (c + g) > 200 AND 10 * cpg * 200 > 6 * c * g
)
SELECT chrom, min(start_pos) AS start_pos, max(start_pos) + 199 AS end_pos,
    count(*) AS window_count, max(ratio) AS max_cpg_ratio
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY chrom ORDER BY start_pos) AS n FROM rich)
GROUP BY chrom, n
