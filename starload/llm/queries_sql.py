"""Brute-force DuckDB reference queries for the corpus jobs, or for their non-approximate parts."""

_WORD = r"[^\x20\x09-\x0D]+"
_LOWERED = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = f"regexp_extract_all(coalesce(text, ''), '{_WORD}')"
_LOWER_WORDS = f"regexp_extract_all(coalesce({_LOWERED.format('text')}, ''), '{_WORD}')"

# Requires the CTEs nodes(id) and links(id, other), with each edge listed in both directions.
_COMPONENTS = """
reach(id, other) AS (
    SELECT id, id FROM nodes
    UNION SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
),
components AS (
    SELECT id, min(other) AS component_id,
        (SELECT count(*) FROM links WHERE links.id = reach.id) AS n_links
    FROM reach GROUP BY id
)"""

REPEATED_SPAN_REMOVAL = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead AS size FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (
    SELECT *, size = 35 AND count(*) OVER (PARTITION BY content) > 1 AS repeats FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE texts AS (SELECT doc_id AS id, {_LOWER_WORDS} AS words FROM documents),
nodes AS (
    SELECT id, list_distinct([
        array_to_string(words[i : i + 2], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 2, least(len(words), 1)))
    ]) AS shingles FROM texts
),
entries AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM entries a JOIN entries b USING (shingle) WHERE a.id <> b.id
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),{_COMPONENTS}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, n_links
FROM nodes JOIN components USING (id)
"""

EMBEDDING_COMPONENTS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    FROM nodes
    WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.id <> b.id
        AND CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) END >= 0.98
),{_COMPONENTS}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM components
"""

URL_RULE_MATCHES = f"""
WITH rules(name, prefix) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1) AS written,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
parsed AS (SELECT page_id, {_LOWERED.format("written")} AS host, path FROM parts)
SELECT page_id, host, path, arg_max(name || prefix, length(name || prefix)) AS rule
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || name) AND starts_with(path, prefix)
GROUP BY ALL
"""

UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, doc_id IN (FROM held_out) AS held_out,
        unnest(list_append({_LOWER_WORDS}, ' ')) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
census AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), census GROUP BY ALL
"""

SOURCE_SIZES = f"""
SELECT doc_id, len({_WORDS}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""
