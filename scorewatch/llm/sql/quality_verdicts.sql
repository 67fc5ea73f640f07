WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS filled, regexp_extract_all(filled, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(filled, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest([{'first': i, 'run': words[i:i + 2]} FOR i IN range(1, len(words) - 1)], max_depth := 2)
    FROM texts
),
repeats AS (
    SELECT doc_id, count(DISTINCT first + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(filled, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(filled, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed
        AND word_chars BETWEEN 3 * n_words AND 12 * n_words
        AND 5 * n_symbols <= n_words
        AND 2 * n_dup_lines <= len(regexp_split_to_array(filled, '\n+'))
        AND 2 * len(regexp_extract_all(filled, '\p{Lu}')) <= word_chars
        AND 10 * len(regexp_extract_all(filled, '[0-9]')) <= 3 * word_chars
        AND len([word FOR word IN regexp_extract_all(lower(filled), '[\p{L}\p{N}]+') IF word IN (
            'asshole', 'bastard', 'bitch', 'clown', 'cretin', 'disgusting', 'dumbass', 'idiot', 'imbecile', 'jerk',
            'loser', 'moron', 'pathetic', 'scum', 'scumbag', 'stupid', 'trash', 'worthless'
        )]) < 2 AS kept
FROM texts LEFT JOIN repeats USING (doc_id)
