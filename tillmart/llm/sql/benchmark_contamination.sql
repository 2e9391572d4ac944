WITH item_words AS (
    SELECT item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), document_words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), item_windows AS (
    SELECT item_id, least(len(words), 13) AS size,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS passage
    FROM item_words WHERE len(words) > 0
), stretches AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS first_word,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM document_words JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(words)
), hit_words AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(first_word, first_word + size)) AS word
    FROM stretches JOIN item_windows USING (size, passage)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM document_words) LEFT JOIN hit_words USING (doc_id)
GROUP BY doc_id, n_words
