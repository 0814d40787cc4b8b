WITH ends AS (
    SELECT sample_uuid, unnest([
        upper(letters[start_pos : start_pos + 3]),
        reverse(translate(upper(letters[end_pos - 3 : end_pos]), 'ACGT', 'TGCA'))
    ]) AS motif
    FROM sample_fragments JOIN chromosomes USING (chrom) WHERE span >= 4 AND end_pos <= chrom_length
)
SELECT *, motif_count / sum(motif_count) OVER (PARTITION BY sample_uuid) AS motif_share
FROM (
    SELECT sample_uuid, motif, count(*) AS motif_count
    FROM ends WHERE regexp_full_match(motif, '[ACGT]+') GROUP BY ALL
)
