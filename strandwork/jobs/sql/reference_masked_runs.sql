WITH kinds AS (
    SELECT chrom, position, if(letter IN ('N', 'n'), 'gap', 'repeat') AS run_kind
    FROM genome_positions WHERE letter = 'N' OR letter BETWEEN 'a' AND 'z'
)
SELECT chrom, min(position) AS start_pos, max(position) AS end_pos, run_kind
FROM (
    SELECT *, position - row_number() OVER (PARTITION BY chrom, run_kind ORDER BY position) AS run
    FROM kinds
)
GROUP BY chrom, run_kind, run
