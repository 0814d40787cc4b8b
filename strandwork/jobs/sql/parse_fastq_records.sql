SELECT line_id, file_path, regexp_extract(line_text, '@([^ \t]*)', 1) AS read_name,
    upper(letters) AS bases, avg(ascii(mark) - 33) AS mean_quality,
    count(*) FILTER (ascii(mark) - 33 < 20) AS low_quality_bases
FROM (SELECT *, unnest(string_split(quality, '')) AS mark FROM fastq_entries)
GROUP BY ALL
