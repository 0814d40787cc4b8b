-- The terms in which the jobs' definitions are written.
WITH
-- Every BED and track line with its parsed fields; a field that is absent or no integer is null.
parsed AS NOT MATERIALIZED (
    SELECT source_table, line_id, file_path, line_text, written_at,
        regexp_extract(file_path, '[^/]*$') AS file_name,
        len(f) AS field_count,
        f[1] AS chrom,
        if(regexp_full_match(f[2], '[+-]?[0-9]+'), try_cast(f[2] AS INTEGER), NULL) AS start_pos,
        if(regexp_full_match(f[3], '[+-]?[0-9]+'), try_cast(f[3] AS INTEGER), NULL) AS end_pos,
        f[4] AS name,
        if(regexp_full_match(f[5], '[+-]?[0-9]+'), try_cast(f[5] AS INTEGER), NULL) AS score,
        f[6] AS strand
    FROM (
        SELECT *, string_split(line_text, chr(9)) AS f
        FROM (
            SELECT 'bed_lines' AS source_table, * FROM bed_lines
            UNION ALL BY NAME
            SELECT 'track_lines' AS source_table, * FROM track_lines
        )
    )
),
regions AS NOT MATERIALIZED (
    FROM parsed WHERE source_table = 'bed_lines' AND start_pos NOTNULL AND end_pos NOTNULL
),
bed_records AS NOT MATERIALIZED (FROM regions WHERE field_count >= 6 AND score NOTNULL),
track_records AS NOT MATERIALIZED (
    SELECT *, file_name AS track
    FROM parsed
    WHERE source_table = 'track_lines' AND field_count >= 6
        AND start_pos NOTNULL AND end_pos NOTNULL AND score NOTNULL
),
fragments AS NOT MATERIALIZED (
    SELECT *, end_pos::BIGINT - start_pos + 1 AS span,
        (start_pos::BIGINT + end_pos) // 2 AS midpoint
    FROM bed_records WHERE start_pos BETWEEN 1 AND end_pos
),
features AS NOT MATERIALIZED (
    SELECT *, end_pos::BIGINT - start_pos + 1 AS span,
        (start_pos::BIGINT + end_pos) // 2 AS midpoint
    FROM track_records WHERE start_pos BETWEEN 1 AND end_pos
),
peaks AS NOT MATERIALIZED (
    FROM features WHERE track IN ('peaks_a.bed', 'peaks_b.bed', 'peaks_c.bed')
),

owners AS NOT MATERIALIZED (
    SELECT DISTINCT sample_uuid, bed_file_path_selected_sample AS file_path
    FROM sample_manifest WHERE sample_uuid NOTNULL AND bed_file_path_selected_sample NOTNULL
),
sample_labels AS NOT MATERIALIZED (
    SELECT sample_uuid,
        if(count(DISTINCT subject_code) = 1, min(subject_code), NULL) AS subject_code,
        if(count(DISTINCT diagnosis) = 1, min(diagnosis), NULL) AS diagnosis,
        if(count(DISTINCT tumor_fraction) = 1, min(tumor_fraction), NULL) AS tumor_fraction
    FROM sample_manifest WHERE sample_uuid NOTNULL GROUP BY sample_uuid
),
sample_fragments AS NOT MATERIALIZED (FROM fragments JOIN owners USING (file_path)),

known_chroms AS NOT MATERIALIZED (
    SELECT 'chr' || n AS chrom FROM range(1, 23) t(n) UNION ALL VALUES ('chrX'), ('chrY')
),
genome_lines AS NOT MATERIALIZED (
    SELECT chrom, line_text,
        row_number() OVER in_order - 1 AS row_no,
        (sum(length(line_text)) OVER in_order - length(line_text) + 1)::BIGINT AS start_pos
    FROM reference_lines JOIN known_chroms ON regexp_extract(file_path, '[^/]*$') = chrom || '.fa'
    WHERE NOT contains(line_text, '>')
    WINDOW in_order AS (PARTITION BY chrom ORDER BY line_id)
),
chromosomes AS NOT MATERIALIZED (
    SELECT chrom, string_agg(line_text, '' ORDER BY row_no) AS letters,
        sum(length(line_text))::BIGINT AS chrom_length
    FROM genome_lines GROUP BY chrom HAVING chrom_length > 0
),
-- Every position with its letter, and the upper-cased letters from there on, up to 31. They are
-- cut from stretches of two hundred positions, since slicing a whole chromosome is slow.
genome_stretches AS MATERIALIZED (
    SELECT chrom, skipped, letters[skipped + 1 : skipped + 230] AS stretch
    FROM (SELECT *, unnest(range(0, chrom_length, 200)) AS skipped FROM chromosomes)
),
genome_positions AS NOT MATERIALIZED (
    SELECT chrom, skipped + i AS position, stretch[i] AS letter, upper(stretch[i : i + 30]) AS ahead
    FROM (SELECT *, unnest(range(1, least(200, length(stretch)) + 1)) AS i FROM genome_stretches)
),
-- The bases of each region that has any, clipped to its chromosome.
extracted AS NOT MATERIALIZED (
    SELECT regions.*, letters[greatest(start_pos, 1) : least(end_pos, chrom_length)] AS bases
    FROM regions JOIN chromosomes USING (chrom)
    WHERE greatest(start_pos, 1) <= least(end_pos, chrom_length)
),

sample_lines AS NOT MATERIALIZED (
    SELECT *, regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.fa$', '') AS sample_uuid,
        regexp_matches(line_text, '^[@+;!~]') AS is_marked,
        regexp_matches(line_text, '^[\x00-\x20]*>') AS is_header
    FROM read_lines
),
reads AS NOT MATERIALIZED (
    SELECT *, upper(line_text) AS bases
    FROM sample_lines WHERE line_text <> '' AND NOT is_marked AND NOT is_header
),
-- Every position of every read, with the letters from there on, up to 31.
read_positions AS NOT MATERIALIZED (
    SELECT line_id, sample_uuid, written_at, position, length(line_text) AS raw_length,
        length(bases) AS read_length, bases[position : position + 30] AS ahead
    FROM (SELECT *, unnest(generate_series(1, length(bases))) AS position FROM reads)
),
-- The run of A, C, G and T that starts at each position, and its reverse complement. Where the run
-- has k letters, its canonical k-mer is least(left(run, k), right(mirrored, k)).
read_runs AS NOT MATERIALIZED (
    SELECT *, reverse(translate(run, 'ACGT', 'TGCA')) AS mirrored
    FROM (SELECT *, regexp_extract(ahead, '^[ACGT]*') AS run FROM read_positions)
),
genome_runs AS NOT MATERIALIZED (
    SELECT *, reverse(translate(run, 'ACGT', 'TGCA')) AS mirrored
    FROM (SELECT *, regexp_extract(ahead, '^[ACGT]*') AS run FROM genome_positions)
),

screen_entries AS NOT MATERIALIZED (
    SELECT min(regexp_extract(line_text, '>([^ \t]*)', 1)) FILTER (is_header) AS contaminant,
        upper(string_agg(if(is_header, '', line_text), '' ORDER BY line_id)) AS letters
    FROM (
        SELECT *, regexp_matches(line_text, '^[\x00-\x20]*>') AS is_header,
            count(*) FILTER (is_header) OVER (PARTITION BY file_path ORDER BY line_id) AS entry
        FROM screen_lines WHERE NOT starts_with(line_text, ';')
    )
    WHERE entry > 0 GROUP BY file_path, entry
),
fastq_entries AS MATERIALIZED (
    SELECT line_id, file_path, line_text, lead(line_text, 1) OVER in_order AS letters,
        lead(line_text, 2) OVER in_order AS separator, lead(line_text, 3) OVER in_order AS quality
    FROM read_lines
    WINDOW in_order AS (PARTITION BY file_path ORDER BY line_id)
    QUALIFY starts_with(line_text, '@') AND regexp_full_match(letters, '[A-Za-z]+')
        AND starts_with(separator, '+') AND regexp_full_match(quality, '[!-~]+')
        AND length(quality) = length(letters)
),
-- The place on the genome for which most of a read's unique 21-mers vote.
read_places AS NOT MATERIALIZED (
    WITH anchors AS (
        SELECT chrom, position AS anchor_pos, left(run, 21) AS kmer
        FROM genome_runs WHERE length(run) >= 21
        QUALIFY count(*) OVER (PARTITION BY least(left(run, 21), right(mirrored, 21))) = 1
    ),
    kmers AS (
        SELECT line_id, read_length, unnest(['+', '-']) AS strand,
            unnest([left(run, 21), right(mirrored, 21)]) AS kmer,
            unnest([position - 1, read_length - position - 20]) AS shift
        FROM read_runs WHERE length(run) >= 21
    ),
    places AS (
        SELECT line_id, chrom, anchor_pos - shift AS start_pos,
            anchor_pos - shift + read_length - 1 AS end_pos, strand, count(*) AS votes
        FROM kmers JOIN anchors USING (kmer) GROUP BY ALL HAVING votes >= 3
    )
    FROM places
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY -votes, chrom, start_pos, strand) = 1
),
-- Every sample with a fragment by every target, with the fragments that overlap the target.
target_counts AS NOT MATERIALIZED (
    WITH sizes AS (SELECT sample_uuid, count(*) AS sample_size FROM sample_fragments GROUP BY ALL),
    targets AS (FROM features WHERE track = 'targets.bed'),
    hits AS (
        SELECT sample_uuid, t.line_id, count(*) AS hit_count
        FROM sample_fragments f JOIN targets t USING (chrom)
        WHERE f.start_pos <= t.end_pos AND t.start_pos <= f.end_pos GROUP BY ALL
    )
    SELECT sample_uuid, line_id AS target_line_id, name AS target_name,
        coalesce(hit_count, 0) AS fragment_count, fragment_count * 1e6 / sample_size AS per_million
    FROM (FROM sizes, targets) LEFT JOIN hits USING (sample_uuid, line_id)
)
