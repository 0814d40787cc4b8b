SELECT sample_uuid,
    CASE WHEN line_text IS NULL THEN 'unreadable' WHEN line_text = '' THEN 'blank'
        WHEN is_marked THEN 'marker' WHEN is_header THEN 'header'
        WHEN regexp_matches(line_text, '[^ACGTNacgtn]') THEN 'not_dna'
        WHEN length(line_text) <= 150 THEN 'short_read' ELSE 'long_read' END AS line_kind,
    count(*) AS line_count, count(DISTINCT line_text) AS distinct_lines,
    sum(coalesce(length(line_text), 0))::BIGINT AS total_chars,
    max(coalesce(length(line_text), 0)) AS max_chars
FROM sample_lines GROUP BY ALL
