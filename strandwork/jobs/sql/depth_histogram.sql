WITH genome AS (SELECT sum(chrom_length) AS genome_size FROM chromosomes),
depths AS (
    SELECT sample_uuid, chrom, position, count(*) AS depth
    FROM (
        SELECT sample_uuid, chrom,
            unnest(generate_series(start_pos, least(end_pos, chrom_length))) AS position
        FROM sample_fragments JOIN chromosomes USING (chrom)
    )
    GROUP BY ALL
),
counts AS (
    SELECT sample_uuid, depth, count(*) AS base_count FROM depths GROUP BY ALL
    UNION ALL
    SELECT sample_uuid, 0, ((FROM genome) - count(position))::BIGINT
    FROM (SELECT DISTINCT sample_uuid FROM sample_fragments) LEFT JOIN depths USING (sample_uuid)
    GROUP BY sample_uuid
)
SELECT *, sum(base_count) OVER (PARTITION BY sample_uuid ORDER BY depth DESC) / (FROM genome)
    AS share_at_least
FROM counts WHERE base_count > 0
