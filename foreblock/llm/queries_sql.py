"""DuckDB equivalents of queries in :mod:`foreblock.llm.queries`. Some return only the leading columns."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_TOKEN_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_TOKEN_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

BENCHMARK_HITS = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_TOKEN_PATTERN}) AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_TOKEN_PATTERN}) AS words FROM benchmark),
item_windows AS (
    SELECT item_id, words[start : start + 12] AS phrase
    FROM items, unnest(range(1, greatest(len(words) - 12, 1) + 1)) AS starts(start) WHERE len(words) > 0),
doc_windows AS (
    SELECT doc_id, start, words[start : start + width - 1] AS phrase
    FROM docs, (SELECT DISTINCT len(phrase) AS width FROM item_windows),
        unnest(range(1, len(words) - width + 2)) AS starts(start)),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + len(phrase))) AS word
    FROM doc_windows JOIN item_windows USING (phrase))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WHITESPACE_TOKEN_PATTERN}) AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, 1) + 1)]) AS shingle
    FROM docs WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 75 * (x.n_shingles + y.n_shingles - shared)),
reach(doc_id, reached) AS (SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, b FROM reach JOIN links ON a = reached)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

BASE_QUALITY_COUNTS = f"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WHITESPACE_TOKEN_PATTERN}) AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WHITESPACE_TOKEN_PATTERN})] AS lines
    FROM documents),
triples AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
        unnest([array_to_string(words[i : i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS triple
    FROM docs),
repeated AS (FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1),
covered AS (SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (doc_id)
"""

SUBSTRING_DEDUP = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WHITESPACE_TOKEN_PATTERN}) AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 18)) AS start,
        unnest([array_to_string(words[i : i + 19], ' ') FOR i IN range(1, len(words) - 18)]) AS phrase
    FROM docs),
later AS (FROM windows QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, start) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS place FROM later),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS joined
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(joined, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""
