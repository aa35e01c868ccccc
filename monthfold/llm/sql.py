"""Brute-force DuckDB SQL reference implementations of the predefined queries."""

_WORDS_EXPR = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER_EXPR = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

QUALITY_VERDICTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_EXPR.format(text="text")} AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS w
    FROM places WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows WHERE w IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, w) > 1),
         range(3) AS steps(step)
    GROUP BY doc_id
), measures AS (
    SELECT doc_id, len(words) AS n_words, length(text) AS n_chars, len(lines) AS n_lines,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           len(list_filter(words, lambda w: regexp_matches(w, '\pL'))) AS n_letter_words,
           len(list_filter(words, lambda w: w = upper(w) AND w <> lower(w))) AS n_upper_words
    FROM split LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND n_symbols <= 0.03 * n_chars AND 2 * n_dup_lines <= n_lines
           AND word_chars BETWEEN 2.5 * n_words AND 12 * n_words
           AND 2 * n_upper_words <= n_words AND n_letter_words >= 0.7 * n_words AS kept
FROM measures
"""

BACKOFF_SCORES = f"""
WITH split AS (
    SELECT doc_id, {_WORDS_EXPR.format(text="lower(text)")} AS words FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), grams AS (
    SELECT doc_id, place, word AS one, lag(word) OVER text || ' ' || word AS two,
           lag(word, 2) OVER text || ' ' || lag(word) OVER text || ' ' || word AS three
    FROM places WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place, greatest(1, count(*) OVER () - count(*) OVER (PARTITION BY doc_id)) AS c0,
           count(one) OVER (PARTITION BY one) - count(one) OVER (PARTITION BY one, doc_id) AS c1,
           count(two) OVER (PARTITION BY two) - count(two) OVER (PARTITION BY two, doc_id) AS c2,
           count(three) OVER (PARTITION BY three)
               - count(three) OVER (PARTITION BY three, doc_id) AS c3
    FROM grams
), scored AS (
    SELECT doc_id, c1 = 0 AS unknown, least(place, 3) - sign(c1) - sign(c2) - sign(c3) AS steps,
           CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER text WHEN c2 > 0 THEN c2 / lag(c1) OVER text
                ELSE greatest(c1, 1) / c0 END AS frequency
    FROM elsewhere WINDOW text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(steps) AS n_words, count(*) FILTER (steps > 0) AS n_backoffs,
       count(*) FILTER (unknown) AS n_unknown,
       coalesce(sum(ln(frequency) + steps * ln(0.4)), 0) AS log_score,
       exp(-log_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
"""

TEXT_NEAR_DUPLICATES = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, {_WORDS_EXPR.format(text=_ASCII_LOWER_EXPR)} AS words FROM documents
), places AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS shingle
    FROM places QUALIFY place >= least(n, 5)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM shingles x JOIN shingles y USING (shingle) WHERE a <> b GROUP BY a, b)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.n + y.n - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id
FROM sizes
"""

_FINITE_PREDICATE = (
    "len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"
)

# Ground truth for the approximate search, which must reach at least 90% recall on these pairs.
EXACT_NEIGHBOURS = f"""
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE {_FINITE_PREDICATE} AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v) AS score
    FROM usable q JOIN usable c ON len(q.v) = len(c.v) AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""

_ASSIGN_CLUSTERS_CTE = """assigned{n} AS (
    SELECT vec_id, cluster, distance
    FROM (SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
          FROM points JOIN centroids{n} USING (axis) GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""
# Integer division truncates towards zero, so round negative sums down to a multiple of n first.
_UPDATE_CENTROIDS_CTE = """centroids{following} AS (
    SELECT cluster, axis, coalesce((total - (total % n + n) % n) // n, c)::BIGINT AS c
    FROM centroids{n} LEFT JOIN (
        SELECT cluster, axis, sum(x) AS total, count(*) AS n
        FROM points JOIN assigned{n} USING (vec_id) GROUP BY ALL) USING (cluster, axis)
)"""
_ITERATION_CTES = ", ".join(
    f"{_ASSIGN_CLUSTERS_CTE}, {_UPDATE_CENTROIDS_CTE}".format(n=n, following=n + 1)
    for n in range(3)
)

CENTROID_CLUSTERS = f"""
WITH usable AS (
    FROM embeddings WHERE len(embedding) = 64 AND {_FINITE_PREDICATE}
), points AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS axis,
           floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM usable
), centroids0 AS (
    SELECT cluster, axis, x AS c
    FROM (SELECT vec_id, (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INT AS cluster
          FROM usable QUALIFY cluster < 16) JOIN points USING (vec_id)
), {_ITERATION_CTES}, {_ASSIGN_CLUSTERS_CTE.format(n=3)}
SELECT vec_id, cluster, distance,
       sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
       sum(distance) OVER ()::BIGINT AS inertia, centroid_sha256
FROM assigned3 JOIN (
    SELECT cluster, sha256(string_agg(c, ',' ORDER BY axis)) AS centroid_sha256
    FROM centroids3 GROUP BY cluster) USING (cluster)
"""

# Builds the trie from the tables `members` (conv_id) and `steps` (conv_id, depth, role, text).
TRIE_FROM_STEPS = f"""
paths AS (
    SELECT conv_id, 0 AS depth, [] AS path, 0 AS words FROM members
    UNION ALL
    SELECT conv_id, depth, list((role, text)) OVER (PARTITION BY conv_id ORDER BY depth),
           len({_WORDS_EXPR.format(text="text")})
    FROM steps
), nodes AS (
    SELECT path, depth, words, min(conv_id) AS conv_id, count(*) AS n_convs,
           sha256(coalesce(string_agg(conv_id, ',' ORDER BY conv_id) FILTER (ends), '')) AS digest
    FROM (SELECT *, depth = max(depth) OVER (PARTITION BY conv_id) AS ends FROM paths)
    GROUP BY path, depth, words
), families AS (
    SELECT n.*, (SELECT count(*) FROM nodes c WHERE c.depth = n.depth + 1
                 AND c.path[1:n.depth] = n.path) AS n_children
    FROM nodes n
)
SELECT n.conv_id, n.depth, parent.conv_id AS parent_conv_id, n.n_convs, n.n_children,
       count(*) FILTER (below.n_children = 0) AS n_leaves,
       sum((below.n_convs - 1) * below.words)::BIGINT AS saved_tokens, n.digest AS ends_sha256
FROM families n
JOIN (SELECT *, path[1:unnest(range(depth + 1))] AS above FROM families) below ON above = n.path
LEFT JOIN nodes parent ON parent.depth = n.depth - 1 AND parent.path = n.path[1:n.depth - 1]
GROUP BY ALL
"""

NUMBERED_TURNS = """
SELECT conv_id,
       row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, text) AS depth,
       role, text
FROM (SELECT * REPLACE (coalesce(role, '') AS role, coalesce(text, '') AS text) FROM conversations)
"""

PREFIX_TRIE = f"""
WITH members AS (SELECT DISTINCT conv_id FROM conversations), steps AS ({NUMBERED_TURNS}),
{TRIE_FROM_STEPS}"""
