WITH sites AS (
    SELECT DISTINCT chrom, strand, if(strand = '+', start_pos, end_pos) AS site
    FROM features WHERE track = 'genes.bed' AND strand IN ('+', '-')
),
counts AS (
    SELECT sample_uuid, (floor(shift / 50) * 50)::INTEGER AS offset_bin, count(*) AS pair_count
    FROM (
        SELECT sample_uuid, (midpoint - site) * if(sites.strand = '+', 1, -1) AS shift
        FROM sample_fragments JOIN sites USING (chrom)
    )
    WHERE shift BETWEEN -1000 AND 999 GROUP BY ALL
)
SELECT *, pair_count / sum(pair_count) OVER (PARTITION BY sample_uuid) AS pair_share FROM counts
