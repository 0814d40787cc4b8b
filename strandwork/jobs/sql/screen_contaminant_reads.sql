WITH markers AS (
    SELECT least(word, reverse(translate(word, 'ACGT', 'TGCA'))) AS kmer,
        min(contaminant) AS marked_name
    FROM (
        SELECT contaminant, letters[i : i + 20] AS word
        FROM (SELECT *, unnest(generate_series(1, length(letters))) AS i FROM screen_entries)
    )
    WHERE regexp_full_match(word, '[ACGT]{21}') GROUP BY 1 HAVING count(DISTINCT contaminant) = 1
),
kmers AS (
    SELECT sample_uuid, line_id, least(left(run, 21), right(mirrored, 21)) AS kmer
    FROM read_runs WHERE length(run) >= 21
),
attributed AS (
    SELECT sample_uuid, line_id, marked_name, count(*) AS hits
    FROM kmers JOIN markers USING (kmer) GROUP BY 1, 2, 3 HAVING hits >= 3
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY hits DESC, marked_name) = 1
),
totals AS (SELECT sample_uuid, count(DISTINCT line_id) AS total FROM kmers GROUP BY ALL)
SELECT sample_uuid, marked_name AS contaminant, count(*) AS read_count,
    count(*) / min(total) AS read_share
FROM attributed JOIN totals USING (sample_uuid) GROUP BY ALL
