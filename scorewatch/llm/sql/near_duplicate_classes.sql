WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\p{Z}\x09-\x0D\x1C-\x1F\x85]+') AS words FROM documents
),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS own
    FROM texts WHERE len(words) > 0
),
shingles AS (SELECT doc_id, len(own) AS size, unnest(own) AS shingle FROM sets),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM shingles AS one JOIN shingles AS other USING (shingle) WHERE one.doc_id != other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.doc_id
)
SELECT doc_id, class_id, coalesce(n_links, 0) AS n_links
FROM (SELECT doc_id, min(other_id) AS class_id FROM reached GROUP BY doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n_links FROM links GROUP BY doc_id) USING (doc_id)
