SELECT file_path, sum(copies)::BIGINT AS fragment_count, count(*) AS molecule_count,
    count(*) FILTER (copies = 1) AS singleton_count
FROM (
    SELECT file_path, chrom, start_pos, end_pos, strand, count(*) AS copies
    FROM fragments GROUP BY ALL
)
GROUP BY ALL
