"""Independent DuckDB reference implementations of selected corpus jobs."""

# Computes the exact overlap of every document pair.
NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM (shingles JOIN sizes USING (doc_id)) a JOIN (shingles JOIN sizes USING (doc_id)) b
        ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reachable.doc_id, partner FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles,
    (SELECT min(reached) FROM reachable WHERE reachable.doc_id = sizes.doc_id) AS component_id
FROM sizes
"""

LETTER_RUNS_SQL = r"""
SELECT doc_id, translate(
    unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]{7,}')),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
FROM documents
"""

# Reads the ``occurrences`` table. Finds neighbours by joining on single-character deletions.
SPELLING_GROUPS_SQL = """
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 7 GROUP BY word HAVING n >= 2
), gaps AS (
    SELECT word, place, word[:place] || word[place + 2:] AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
), pairs AS (
    SELECT a.word, b.word AS other FROM gaps a JOIN gaps b USING (place, rest)
    WHERE a.word <> b.word
    UNION SELECT word, rest FROM gaps
    UNION SELECT rest, word FROM gaps
), neighbours AS (
    SELECT pairs.word, count(*) AS n_near, max(n) AS best_n,
        first(other ORDER BY n DESC, other) AS best
    FROM pairs JOIN words ON words.word = other GROUP BY pairs.word
), formed AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
        if(best_n >= 10 * n, best, NULL) AS form, if(best_n >= 10 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN neighbours USING (word)
), chains(word, root, further) AS (
    SELECT word, word, form FROM formed
    UNION ALL
    SELECT chains.word, further, form FROM chains JOIN formed ON formed.word = further
)
SELECT word, form, root, n, n_near, form_n
FROM formed JOIN chains USING (word) WHERE further IS NULL
"""

SPELLING_VARIANTS_SQL = (
    f"WITH occurrences AS ({LETTER_RUNS_SQL}) FROM ({SPELLING_GROUPS_SQL})"
)

# Evaluates every document against every permutation of the filters.
FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
        concat(
            if(len(words) < 200, 'A', ''),
            if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
), orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || name FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS names(name)
    WHERE NOT contains(filter_order, name)
), walked AS (
    SELECT *, filter_order[step] AS name, contains(failed, name) AS fails,
        translate(failed, filter_order[:step - 1], '') = failed AS arrives
    FROM judged, orders, range(1, 6) AS steps(step) WHERE length(filter_order) = 5
)
SELECT part, filter_order, step::INT AS step,
    count(*) FILTER (arrives AND NOT fails) AS kept,
    count(*) FILTER (arrives AND fails) AS removed,
    count(*) FILTER (fails AND NOT arrives) AS redundant,
    count(*) FILTER (failed = name) AS unique_fails,
    count(*) FILTER (arrives AND fails AND good) AS good_lost,
    count(*) FILTER (arrives AND fails AND toxic) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, name))::BIGINT AS shapley
FROM walked GROUP BY part, filter_order, step, name
"""
