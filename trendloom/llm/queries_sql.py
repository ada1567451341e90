"""Reference DuckDB SQL for the corpus queries, where expressible. Favours clarity over scale."""

_TEXT = "coalesce(text, '')"
_SPACE = r"\x20\x09-\x0D"


def _ascii_lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _words(text: str) -> str:
    return f"regexp_extract_all({text}, '[^{_SPACE}]+')"


# DuckDB has no CRC-32, so a ``folds`` table must mark the held-out documents. The end-of-text
# token is the empty string, which cannot collide with a word.
WORD_MODEL_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest({_words(_ascii_lower(_TEXT))} || ['']) AS token
    FROM documents JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id,
           list_distinct([array_to_string(w[i:i + 2], ' ')
                          FOR i IN range(1, greatest(len(w) - 2, least(len(w), 1)) + 1)]) AS s
    FROM (SELECT doc_id, {_words(_ascii_lower(_TEXT))} AS w FROM documents)),
shingles AS (SELECT doc_id, len(s) AS n, unnest(s) AS shingle FROM sets),
links AS (
    SELECT one.doc_id, other.doc_id AS linked
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n, other.n
    HAVING 100 * count(*) >= 85 * (one.n + other.n - count(*))),
paths(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT paths.doc_id, linked FROM paths JOIN links ON reached = links.doc_id)
SELECT doc_id, len(s) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets
JOIN (SELECT doc_id, min(reached) AS component_id FROM paths GROUP BY doc_id) USING (doc_id)
"""

_LINE_KEY = _ascii_lower(f"regexp_replace(line, '^[{_SPACE}]+|[{_SPACE}]+$', '', 'g')")

FREQUENT_LINE_REMOVAL = f"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
    FROM (SELECT doc_id, string_split({_TEXT}, chr(10)) AS parts FROM documents)),
judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM (SELECT *, {_LINE_KEY} AS key FROM lines))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
SELECT query.vec_id AS query_id,
       (row_number() OVER best_first)::INT AS rank,
       found.vec_id, list_dot_product(query.v, found.v)::BIGINT AS score
FROM vectors AS query JOIN vectors AS found ON query.vec_id <> found.vec_id
WHERE query.vec_id % 50 = 0
WINDOW best_first AS (
    PARTITION BY query.vec_id ORDER BY list_dot_product(query.v, found.v) DESC, found.vec_id)
QUALIFY rank <= 5
"""

TEXT_STATISTICS = f"""
WITH parts AS (
    SELECT doc_id, {_TEXT} AS text, {_words(_TEXT)} AS w,
           [line FOR line IN string_split({_TEXT}, chr(10))
            IF regexp_matches(line, '[^{_SPACE}]')] AS lines
    FROM documents),
words AS (SELECT doc_id, generate_subscripts(w, 1) AS place, unnest(w) AS word FROM parts),
windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER next || ' ' || lead(word, 2) OVER next AS three
    FROM words WINDOW next AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_covered
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
          FROM (FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1))
    GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words,
       length(regexp_replace(text, '[{_SPACE}]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN repeats USING (doc_id)
"""
