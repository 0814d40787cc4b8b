WITH molecules AS (
    SELECT *, count(*) OVER (PARTITION BY sample_uuid) AS set_size
    FROM (SELECT DISTINCT sample_uuid, chrom, start_pos, end_pos, strand FROM sample_fragments)
)
SELECT a.sample_uuid AS sample_a, b.sample_uuid AS sample_b, count(*) AS shared_count,
    count(*) / min(least(a.set_size, b.set_size)) AS containment
FROM molecules a JOIN molecules b USING (chrom, start_pos, end_pos, strand)
WHERE a.sample_uuid < b.sample_uuid GROUP BY ALL
