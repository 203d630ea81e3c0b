"""Reference implementations of selected operators in plain DuckDB SQL, not designed to scale."""

# Brute force: match every benchmark n-gram at every document position, with no prefilter.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, size, unnest(list_transform(range(len(words) - size + 1), lambda start:
        {'start': start, 'run': array_to_string(words[start + 1 : start + size], ' ')}
    ), recursive := true)
    FROM split JOIN sizes ON NOT is_item OR size = least(len(words), 10)
), hit_words AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, doc.start + unnest(range(doc.size)) AS place
    FROM runs doc JOIN runs item ON doc.run = item.run AND item.is_item AND NOT doc.is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.id IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
"""

# The repetition metrics that can be computed by counting word 5-grams, without a suffix array.
REPETITION_MEASURES_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(list_transform(range(len(words) - 4), lambda start:
        {'start': start, 'run': array_to_string(words[start + 1 : start + 5], ' ')}
    ), recursive := true)
    FROM split
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(5) steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""
