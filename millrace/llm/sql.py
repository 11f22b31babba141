"""DuckDB reference SQL that defines the expected results of the corpus queries, independently of the operators."""

from string import ascii_lowercase, ascii_uppercase

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

EXACT_DUPLICATES = r"""
WITH hashed AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM hashed WINDOW same AS (PARTITION BY text_sha256)"""

RULE_COUNTS = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
windows AS (
    SELECT doc_id, place, word, lead(word) OVER along AS second, lead(word, 2) OVER along AS third
    FROM numbered WINDOW along AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, [place, place + 1, place + 2] AS places FROM windows WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1),
covered AS (SELECT doc_id, list_unique(flatten(list(places))) AS covered FROM repeated GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0)::BIGINT AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)"""

SOURCE_SIZES = f"""
SELECT doc_id, len({_WORDS}) AS size, (sum(len({_WORDS})) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
filled AS (
    SELECT doc_id, number, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM lines WHERE content <> ''),
windows AS (
    SELECT doc_id, number, lead(number, 2) OVER along AS final,
           [content, lead(content) OVER along, lead(content, 2) OVER along] AS contents
    FROM filled WINDOW along AS (PARTITION BY doc_id ORDER BY number)),
later AS (
    SELECT * FROM windows WHERE final IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, number) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(generate_series(number, final)) AS number FROM later),
spans AS (
    SELECT doc_id, {'start': min(number)::INT, 'end': max(number)::INT + 1} AS span, count(*) AS size
    FROM (SELECT *, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS run FROM covered)
    GROUP BY doc_id, run),
cut AS (SELECT doc_id, list(span ORDER BY span) AS removed, sum(size) AS size FROM spans GROUP BY doc_id),
rest AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS remaining
    FROM lines ANTI JOIN covered USING (doc_id, number) GROUP BY doc_id)
SELECT doc_id, if(text IS NULL, NULL, coalesce(remaining, '')) AS text, coalesce(removed, []) AS removed,
       coalesce(size, 0)::INT AS n_removed_lines
FROM documents LEFT JOIN cut USING (doc_id) LEFT JOIN rest USING (doc_id)"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, {_WORDS} AS words
    FROM (SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS text FROM documents)),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[start:start + 2], ' ')
                                    FOR start IN generate_series(1, greatest(len(words) - 2, 1))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles"""
