WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, is_item, id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL
          SELECT true, item_id, text FROM benchmark)
),
widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
),
windows AS MATERIALIZED (
    SELECT row_id, is_item, id, width, generate_subscripts(phrases, 1) AS place, unnest(phrases) AS phrase
    FROM (SELECT row_id, is_item, id, width,
                 [array_to_string(words[place:place + width - 1], ' ')
                  FOR place IN range(1, len(words) - width + 2)] AS phrases
          FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 10))
),
hits AS (
    SELECT found.row_id, item.id::VARCHAR AS item_id, unnest(range(found.place, found.place + found.width)) AS word
    FROM windows AS found JOIN windows AS item USING (phrase)
    WHERE item.is_item AND NOT found.is_item
)
SELECT id AS doc_id,
       any_value(len(words)) AS n_words,
       count(DISTINCT word) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (row_id)
WHERE NOT is_item
GROUP BY row_id, id
