"""Brute-force DuckDB reference queries that define the expected results of exact corpus jobs."""

DECONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT id AS item_id, width, array_to_string(words[start : start + width - 1], ' ') AS passage
    FROM (SELECT *, least(len(words), 13) AS width FROM split WHERE is_item AND len(words) > 0),
        unnest(range(1, len(words) - width + 2)) AS starts(start)
), doc_windows AS (
    SELECT id AS doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[s : s + width - 1], ' ')
                FOR s IN range(1, len(words) - width + 2)]) AS passage
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width
        FROM split WHERE NOT is_item
    )
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + width)) AS word
        FROM doc_windows JOIN item_windows USING (width, passage)
    )
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(hits.n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits ON id = hits.doc_id
WHERE NOT is_item
"""

JACCARD_JOIN_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingle_sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[s : s + 4], ' ')
        FOR s IN range(1, 1 + least(len(words), greatest(len(words) - 4, 1)))
    ]) AS shingles
    FROM split
), tokens AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingle_sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM tokens a JOIN tokens b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), link_counts AS (
    SELECT one AS doc_id, count(*) AS n FROM links GROUP BY one
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept, coalesce(any_value(n), 0) AS n_links
FROM shingle_sets JOIN reached USING (doc_id) LEFT JOIN link_counts USING (doc_id)
GROUP BY doc_id
"""

SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), passages AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS start,
        unnest([array_to_string(words[s : s + 12], ' ')
                FOR s IN range(1, len(words) - 11)]) AS passage
    FROM split
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 13)) AS place
    FROM (FROM passages QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage))
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
        ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""
