"""DuckDB queries for the corpus job results that can be expressed in SQL."""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

LICENSE_FAMILY_POSITIONS = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), runs AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER ahead AS two,
        concat_ws(' ', word, lead(word) OVER ahead, lead(word, 2) OVER ahead, lead(word, 3) OVER ahead) AS four
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
), found AS (
    SELECT doc_id, place, CASE WHEN four = 'gnu general public license' THEN 'gpl'
        WHEN two = 'apache license' THEN 'apache' WHEN two = 'cc by' THEN 'cc-by' WHEN two = 'mit license' THEN 'mit'
        END AS family
    FROM runs WHERE family IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT family, ',' ORDER BY family), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""

WORD_COUNTS = r"""
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM (SELECT *, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents)
"""
