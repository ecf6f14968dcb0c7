"""Brute-force reference implementations of the corpus queries in DuckDB SQL."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), listed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER own, lead(word, 2) OVER own) AS shingle
    FROM listed
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n_shared
    FROM shingles one JOIN shingles other USING (shingle) WHERE one.doc_id <> other.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * n_shared >= 85 * (one.n_shingles + other.n_shingles - n_shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, NULL AS item, text FROM documents
    UNION ALL
    SELECT NULL, coalesce(item_id::VARCHAR, ''), row_number() OVER (), text FROM benchmark
), worded AS MATERIALIZED (
    SELECT doc_id, item_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), listed AS (
    SELECT doc_id, item_id, item, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), runs AS MATERIALIZED (
    SELECT doc_id, item_id, place, list(word) OVER (
        PARTITION BY doc_id, item ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM listed
), windows AS MATERIALIZED (
    SELECT item_id, run FROM runs WHERE item_id IS NOT NULL AND (len(run) = 10 OR place = 1)
), stretches AS (
    SELECT doc_id, place, run[:width] AS run
    FROM runs JOIN (SELECT DISTINCT len(run) AS width FROM windows) ON width <= len(run)
    WHERE item_id IS NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(run))) AS place
    FROM stretches JOIN windows USING (run)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded WHERE item_id IS NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
