WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents)
),
lengths AS (SELECT DISTINCT least(len(words), 10) AS length FROM texts WHERE is_item AND len(words) > 0),
windows AS (
    SELECT is_item, id, length,
        unnest([{'first': i, 'run': array_to_string(words[i:i + length - 1], ' ')} FOR i IN range(1, len(words) - length + 2)],
            recursive := true)
    FROM texts, lengths WHERE NOT is_item OR length = least(len(words), 10)
),
hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (
        SELECT doc.id AS doc_id, item.id::VARCHAR AS item_id, unnest(range(doc.first, doc.first + doc.length)) AS word_no
        FROM windows AS doc JOIN windows AS item USING (run) WHERE item.is_item AND NOT doc.is_item
    )
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON id = doc_id WHERE NOT is_item
