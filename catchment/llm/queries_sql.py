"""DuckDB reference implementations of the corpus queries expressible in SQL. Tests compare results against them."""

LINE_DEDUP = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, number, regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS content
    FROM lines WHERE content <> ''
), windows AS (
    SELECT doc_id, number AS first, lead(number, 2) OVER onward AS last,
           [content, lead(content) OVER onward, lead(content, 2) OVER onward] AS contents
    FROM filled WINDOW onward AS (PARTITION BY doc_id ORDER BY number) QUALIFY last IS NOT NULL
), later AS (
    FROM windows QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first, last)) AS number, true AS gone FROM later
)
SELECT doc_id,
       if(count(number) > 0, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), ''), NULL)
           AS text,
       count(number) AS n_lines, count(gone) AS n_removed
FROM (SELECT doc_id FROM documents) LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, number)
GROUP BY doc_id
"""

SUBSTRING_DEDUP = r"""
WITH words AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, regexp_extract_all(text, '[^ \x09-\x0D]+') AS parts FROM documents)
), windows AS (
    SELECT doc_id, number AS first, string_agg(word, ' ') OVER ahead AS content
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35
), repeated AS (
    FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(first, first + 35)) AS number, true AS gone FROM repeated
)
SELECT doc_id, count(number) AS n_words, count(gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY number) FILTER (gone IS NULL), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, number)
GROUP BY doc_id
"""

_PLAIN_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (
    SELECT doc_id, {_PLAIN_WORDS} AS parts FROM documents
), windows AS (
    SELECT item_id::varchar AS item, size, array_to_string(parts[first:first + size - 1], ' ') AS content
    FROM (SELECT item_id, {_PLAIN_WORDS} AS parts, least(len(parts), 10) AS size FROM benchmark),
         unnest(generate_series(1, len(parts) - size + 1)) AS starts(first)
    WHERE size > 0
), ahead AS (
    SELECT doc_id, first,
           list(word) OVER (PARTITION BY doc_id ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS first FROM docs)
), prefixes AS (
    SELECT doc_id, first, size, array_to_string(words[:size], ' ') AS content
    FROM ahead JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
), hits AS (
    SELECT doc_id, item, unnest(range(first, first + size)) AS number FROM prefixes JOIN windows USING (size, content)
)
SELECT doc_id, n_words, count(DISTINCT number) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(parts) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
