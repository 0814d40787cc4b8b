SELECT count(*) FILTER (contains(line, 'a')) AS lines_with_a,
    count(*) FILTER (contains(line, 'b')) AS lines_with_b
FROM (SELECT unnest(regexp_split_to_array(text, '\r\n|\n|\r')) AS line FROM documents)
