WITH stretches AS MATERIALIZED (
    SELECT chrom, skipped, letters[skipped + 1 : skipped + 249] AS stretch
    FROM (SELECT *, unnest(range(0, chrom_length, 200)) AS skipped FROM chromosomes)
),
words AS MATERIALIZED (
    SELECT chrom, skipped + i AS position, stretch[i : i + 49] AS word
    FROM (SELECT *, unnest(range(1, 201)) AS i FROM stretches)
    WHERE regexp_full_match(word, '[ACGT]{50}')
),
either_strand AS (
    SELECT chrom, position, unnest(['+', '-']) AS strand,
        unnest([word, reverse(translate(word, 'ACGT', 'TGCA'))]) AS word
    FROM words
),
pairs AS (
    SELECT a.chrom AS chrom_a, a.position AS at_a, b.chrom AS chrom_b, b.position AS at_b, strand,
        if(strand = '+', at_b - at_a, at_b + at_a) AS diagonal,
        at_a - row_number() OVER (PARTITION BY chrom_a, chrom_b, strand, diagonal ORDER BY at_a) run
    FROM words a JOIN either_strand b USING (word)
)
SELECT chrom_a, min(at_a) AS start_a, chrom_b, min(at_b) AS start_b, strand,
    count(*) + 49 AS match_length
FROM pairs
GROUP BY chrom_a, chrom_b, strand, diagonal, run HAVING (chrom_a, start_a) < (chrom_b, start_b)
