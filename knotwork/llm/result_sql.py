"""DuckDB reference queries for the quality and contamination jobs, without hash-based matching."""

LINE_FREQUENCY_QUALITY_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS t, *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT DISTINCT source, coalesce(text, '') AS text FROM documents)
), lines AS (
    SELECT t, source, line, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n_words,
           lower(regexp_replace(line, '[^\p{L}\p{M}]+', '', 'g')) AS letters
    FROM (SELECT t, source, unnest(string_split(text, chr(10))) AS line FROM texts)
), counted AS (
    SELECT *, letters != '' AND count(DISTINCT t) OVER (PARTITION BY source, letters)
              > greatest(4, 0.005 * count(DISTINCT t) OVER (PARTITION BY source)) AS removed
    FROM lines
), by_lines AS (
    SELECT t,
           count(*) FILTER (n_words > 0) - count(DISTINCT line) FILTER (n_words > 0) AS n_dup_lines,
           count(*) FILTER (removed) AS n_removed_lines,
           coalesce(sum(n_words) FILTER (removed), 0)::BIGINT AS n_removed_words
    FROM counted GROUP BY t
), windows AS (
    SELECT t, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS w
    FROM (SELECT t, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onward AS (PARTITION BY t ORDER BY place)
), repeats AS (
    SELECT t, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows WHERE w IS NOT NULL QUALIFY count(*) OVER (PARTITION BY t, w) > 1),
         range(3) AS steps(step)
    GROUP BY t
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(texts.text, '[\x20\x09-\x0D]+', '', 'g')) AS word_chars,
       len(regexp_extract_all(texts.text, '[#*$%&|<>]')) AS n_symbols,
       n_dup_lines,
       coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 2 * coalesce(repeats.n_repeat_words, 0) > n_words AS base_failed,
       n_removed_words > 0
           AND n_words - n_removed_words < greatest(40, n_removed_words) AS depleted,
       NOT base_failed AND NOT depleted AS kept,
       n_removed_lines,
       n_removed_words
FROM documents
JOIN texts ON texts.text = coalesce(documents.text, '')
    AND texts.source IS NOT DISTINCT FROM documents.source
JOIN by_lines USING (t)
LEFT JOIN repeats USING (t)
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS t, id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id AS id, text, false AS is_item FROM documents
        UNION ALL SELECT item_id, text, true FROM benchmark
    )
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT t, id, is_item, size, place, list(word) OVER (
        PARTITION BY t, size ORDER BY place ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING
    ) AS w
    FROM (
        SELECT t, id, is_item, size, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM texts JOIN sizes ON NOT is_item OR size = least(len(words), 10)
    )
    QUALIFY len(w) = size
), hits AS (
    SELECT t, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT d.t, unnest(range(d.place, d.place + d.size)) AS place,
               coalesce(i.id::VARCHAR, '') AS item
        FROM windows AS d JOIN windows AS i ON d.w = i.w AND i.is_item AND NOT d.is_item
    )
    GROUP BY t
)
SELECT id AS doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (t)
WHERE NOT is_item
"""
