SELECT file_path, i::INTEGER AS cycle, count(*) AS base_count,
    avg(ascii(quality[i]) - 33) AS mean_quality,
    avg((ascii(quality[i]) - 33 < 20)::INTEGER) AS low_quality_share,
    avg((upper(letters[i]) IN ('C', 'G'))::INTEGER) AS gc_share,
    avg((upper(letters[i]) NOT IN ('A', 'C', 'G', 'T'))::INTEGER) AS unknown_share
FROM (SELECT *, unnest(generate_series(1, length(letters))) AS i FROM fastq_entries)
GROUP BY ALL
