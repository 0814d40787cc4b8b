WITH patterns(motif, strand, pattern, allowance) AS (
    VALUES ('CCGG', '+', 'CCGG', 0), ('GGTCTC', '+', 'GGTCTC', 0), ('GGTCTC', '-', 'GAGACC', 0),
        ('TTGACAGCTA', '+', 'TTGACAGCTA', 1), ('TTGACAGCTA', '-', 'TAGCTGTCAA', 1)
)
SELECT motif, chrom, position AS start_pos, strand,
    hamming(rpad(regexp_replace(ahead, '[^ACGT]', 'N', 'g'), length(pattern)::INTEGER, 'N'),
        pattern)
        ::INTEGER AS mismatches
FROM genome_positions JOIN patterns ON length(ahead) >= length(pattern)
WHERE mismatches <= allowance
