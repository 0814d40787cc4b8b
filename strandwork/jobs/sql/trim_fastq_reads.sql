WITH sound_parts AS MATERIALIZED (
    SELECT line_id, file_path, upper(letters) AS letters, quality,
        [53 - ascii(mark) FOR mark IN string_split(quality, '')] AS shortfalls,
        list_max([
            [coalesce(list_sum(shortfalls[n + 1 :]), 0), n] FOR n IN range(length(quality) + 1)
        ])[2]::INTEGER AS sound
    FROM fastq_entries
),
adapter_starts AS (
    SELECT line_id, min(skipped) AS before_adapter
    FROM (
        SELECT line_id, skipped, r.letters[skipped + 1 : sound] AS rest, a.letters AS adapter,
            least(length(rest), length(adapter)) AS compared
        FROM (SELECT *, unnest(range(sound)) AS skipped FROM sound_parts) r, screen_entries a
        WHERE starts_with(contaminant, 'adapter')
    )
    WHERE if(compared < 3, false, 10 * hamming(rest[: compared], adapter[: compared]) <= compared)
    GROUP BY ALL
)
SELECT line_id, file_path, letters[: kept] AS bases, quality[: kept] AS qualities,
    (length(quality) - sound)::INTEGER AS quality_cut, (sound - kept)::INTEGER AS adapter_cut,
    kept >= 21 AS is_kept
FROM (
    SELECT *, coalesce(before_adapter, sound) AS kept
    FROM sound_parts LEFT JOIN adapter_starts USING (line_id)
)
