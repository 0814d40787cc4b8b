WITH aligned AS MATERIALIZED (
    SELECT line_id, sample_uuid, chrom, start_pos,
        regexp_replace(upper(letters[start_pos : end_pos]), '[^ACGT]', 'N', 'g') AS expected,
        regexp_replace(bases, '[^ACGT]', 'N', 'g') AS as_read,
        if(strand = '+', as_read, reverse(translate(as_read, 'ACGT', 'TGCA'))) AS seen
    FROM read_places JOIN reads USING (line_id) JOIN chromosomes USING (chrom)
    WHERE start_pos >= 1 AND end_pos <= chrom_length
),
pileup AS MATERIALIZED (
    SELECT sample_uuid, chrom, start_pos + i - 1 AS position,
        expected[i] AS ref_base, seen[i] AS alt_base
    FROM (SELECT *, unnest(generate_series(1, length(seen))) AS i FROM aligned)
    QUALIFY 10 * count(*) FILTER (expected[i] <> seen[i]) OVER (PARTITION BY line_id)
        <= length(seen)
),
depths AS (SELECT chrom, position, count(*) AS depth FROM pileup GROUP BY ALL)
SELECT chrom, position, ref_base, alt_base, count(*) AS alt_count,
    count(DISTINCT sample_uuid) AS sample_count, depth, count(*) / depth AS alt_share
FROM pileup JOIN depths USING (chrom, position)
WHERE ref_base <> alt_base AND 'N' NOT IN (ref_base, alt_base)
GROUP BY chrom, position, ref_base, alt_base, depth HAVING alt_count >= 3
