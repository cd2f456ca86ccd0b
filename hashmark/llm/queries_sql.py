"""Brute-force DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORD = r"'[^\x20\x09-\x0D]+'"

TOP_K_SEARCH = """
    WITH vectors AS (
        SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
        WHERE q.vec_id % 100 = 0
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scores
    QUALIFY rank <= 10
"""

SUBSTRING_DEDUP = f"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) AS words FROM documents
    ), words AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
    ), windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER following AS passage
        FROM words
        WINDOW following AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
        QUALIFY count(*) OVER following = 13
    ), repeats AS (
        SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
    ), kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
        FROM words ANTI JOIN (SELECT doc_id, place + unnest(range(13)) AS place FROM repeats) USING (doc_id, place)
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(text, '')) AS kept_sha256
    FROM texts LEFT JOIN kept USING (doc_id)
"""

URL_FILTER = f"""
    WITH rules (verdict, host, path) AS (
        VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
               ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
    ), urls AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER}) AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
    FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

NEAR_DEDUP = f"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_LOWER}), {_WORD}) AS words FROM documents
    ), words AS (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
    ), shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER following AS shingle
        FROM words
        WINDOW following AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
        QUALIFY place <= greatest(n_words - 3, 0)
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), common AS (
        SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ), links AS MATERIALIZED (
        SELECT a, b
        FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * common.n >= 85 * (x.n + y.n - common.n)
    ), reached (doc_id, other) AS (
        SELECT doc_id, doc_id FROM sizes
        UNION
        SELECT doc_id, b FROM reached JOIN links ON other = a
    )
    SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM sizes JOIN reached USING (doc_id)
    GROUP BY doc_id, n
"""

LETTER_RUNS = f"""
    SELECT doc_id, unnest(regexp_extract_all(translate(text, {_LOWER}), '[a-z\u00c0-\u00ff]+')) AS word FROM documents
"""


def spelling_variants_sql(words_query: str) -> str:
    """Build the SQL that finds spelling variants among the words returned by `words_query`.

    Two words are neighbours if deleting a letter from one, or from both at the same position, makes them equal.
    """
    return f"""
    WITH RECURSIVE words AS MATERIALIZED (
        SELECT word, count(*) AS n FROM ({words_query}) WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
    ), cuts AS MATERIALIZED (
        SELECT *, word[:place] || word[place + 2:] AS rest FROM (SELECT *, unnest(range(length(word))) place FROM words)
    ), near AS (
        SELECT a.word, b.word AS other, b.n FROM cuts a JOIN cuts b USING (place, rest) WHERE a.word != b.word
        UNION SELECT a.word, b.word, b.n FROM cuts a JOIN words b ON a.rest = b.word
        UNION SELECT b.word, a.word, a.n FROM cuts a JOIN words b ON a.rest = b.word
    ), forms AS MATERIALIZED (
        SELECT word, w.n, count(other) AS n_near, if(max(near.n) >= 2 * w.n, max(near.n), NULL) AS form_n,
            if(form_n IS NULL, NULL, first(other ORDER BY near.n DESC, other)) AS form
        FROM words w LEFT JOIN near USING (word) GROUP BY word, w.n
    ), chains AS (
        SELECT word, word AS root, form AS onward FROM forms
        UNION ALL
        SELECT c.word, f.word, f.form FROM chains c JOIN forms f ON c.onward = f.word
    )
    SELECT word, form, root, n, n_near, form_n FROM forms JOIN chains USING (word) WHERE onward IS NULL
    """


SPELLING_VARIANTS = spelling_variants_sql(LETTER_RUNS)

# Evaluates every filter ordering against every document.
FILTER_AUDIT = f"""
    WITH RECURSIVE orders (filter_order) AS (
        SELECT ''
        UNION ALL
        SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters (letter)
        WHERE NOT contains(filter_order, letter)
    ), texts AS (
        SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
               regexp_extract_all(body, {_WORD}) AS words
        FROM documents
    ), judged AS MATERIALIZED (
        SELECT part,
               doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
               doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
               if(len(words) < 200, 'A', '') || if(100 * len(list_distinct(words)) < 50 * len(words), 'B', '')
               || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', '')
               || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
               || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS fails
        FROM texts
    ), runs AS (
        SELECT *, contains(fails, filter_order[step]) AS fails_here,
               coalesce([place FOR place IN range(1, 6) IF contains(fails, filter_order[place])][1], 6) AS gone_at
        FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), orders, range(1, 6) AS steps (step)
        WHERE length(filter_order) = 5
    ), counts AS (
        SELECT part, filter_order, step::INT AS step, sum(if(gone_at > step, n, 0))::BIGINT AS kept,
               sum(if(gone_at = step, n, 0))::BIGINT AS removed,
               sum(if(gone_at < step AND fails_here, n, 0))::BIGINT AS redundant,
               sum(if(fails = filter_order[step], n, 0))::BIGINT AS unique_fails,
               sum(if(gone_at = step AND good, n, 0))::BIGINT AS good_lost,
               sum(if(gone_at = step AND toxic, n, 0))::BIGINT AS toxic_lost
        FROM runs GROUP BY part, filter_order, step
    )
    SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counts
"""
