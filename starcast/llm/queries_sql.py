"""DuckDB equivalents of the corpus queries that can be expressed in SQL, using views named after the input tables."""

_WORDS_SQL = r"regexp_extract_all({text}, '[^\x20\x09-\x0D]+')"
_ASCII_LOWER_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Text is hex-encoded (two digits per byte), and windows are compared by MD5 hash.
REPEATED_PASSAGES = """
WITH texts AS (SELECT doc_id, hex(coalesce(text, '')) AS digits, strlen(coalesce(text, '')) AS n_bytes FROM documents),
windows AS (
    SELECT doc_id, unnest(range(n_bytes - 399)) AS start,
           unnest([md5_number(substr(digits, 2 * place + 1, 800)) FOR place IN range(n_bytes - 399)]) AS content
    FROM texts),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1),
gaps AS (
    SELECT doc_id, start, lag(start + 400) OVER (PARTITION BY doc_id ORDER BY start) AS reached FROM repeated
    QUALIFY reached IS NULL OR reached < start),
heads AS (
    SELECT doc_id, count(*) AS n_spans,
           string_agg(digits[2 * coalesce(reached, 0) + 1 : 2 * start], '' ORDER BY start) AS head
    FROM gaps JOIN texts USING (doc_id) GROUP BY doc_id),
rests AS (
    SELECT doc_id, n_bytes, coalesce(n_spans, 0) AS n_spans, coalesce(head || digits[2 * tail + 1 :], digits) AS rest
    FROM texts LEFT JOIN heads USING (doc_id)
    LEFT JOIN (SELECT doc_id, max(start) + 400 AS tail FROM repeated GROUP BY doc_id) USING (doc_id))
SELECT doc_id, n_bytes, n_bytes - strlen(rest) // 2 AS n_removed, n_spans, sha256(unhex(rest)) AS kept_sha256 FROM rests
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS_SQL.format(text=_ASCII_LOWER_SQL)} AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([words[place : place + 4] FOR place IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared FROM shingles x JOIN shingles y USING (shingle)
          GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b WHERE 100 * shared >= 85 * (x.n + y.n - shared)),
reached AS (SELECT doc_id, doc_id AS a FROM documents UNION SELECT doc_id, b FROM reached JOIN links USING (a))
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(a) AS component_id, doc_id = min(a) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [CAST(floor(1024 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           CAST(list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.vector, other.vector)]) AS BIGINT) AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id WHERE query.vec_id % 100 = 0)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 10
"""

# The policy-independent columns of ``rule_verdicts``.
BASE_MEASUREMENTS = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS_SQL.format(text="body")} AS words,
           [line FOR line IN string_split(body, chr(10)) IF len({_WORDS_SQL.format(text="line")}) > 0] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(len(words) - 2)) AS start,
           unnest([words[place + 1 : place + 3] FOR place IN range(len(words) - 2)]) AS content
    FROM split),
repeats AS (
    SELECT doc_id, count(DISTINCT start + skipped) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1), range(3) skips(skipped)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""
