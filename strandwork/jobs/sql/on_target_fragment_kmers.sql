WITH on_target AS (
    SELECT DISTINCT sample_uuid, b.chrom, b.start_pos, b.end_pos, b.name, b.score, b.strand,
        upper(b.bases) AS bases
    FROM extracted b JOIN owners USING (file_path) JOIN track_records t USING (chrom)
    WHERE b.field_count >= 6 AND b.score NOTNULL AND t.track = 'targets.bed'
        AND greatest(b.start_pos, t.start_pos) <= least(b.end_pos, t.end_pos)
)
SELECT sample_uuid, bases[i : i + 7] AS kmer, count(*) AS kmer_count
FROM (SELECT *, unnest(generate_series(1, greatest(length(bases) - 7, 1))) AS i FROM on_target)
GROUP BY ALL HAVING kmer_count > 1
