"""DuckDB reference queries for the corpus jobs with deterministic results."""

_LOWERED = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

EXACT_DUPLICATES = f"""
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept,
       sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERED} AS lowered FROM documents)
WINDOW same AS (PARTITION BY lowered)
"""

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split),
windows AS (
    SELECT doc_id, n, place, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w,
                                       lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
sets AS (SELECT DISTINCT doc_id, shingle FROM windows WHERE place <= greatest(n - 5, 0)),
sizes AS (SELECT doc_id, count(*) AS n FROM sets GROUP BY doc_id),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM sets x JOIN sets y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id GROUP BY ALL),
links AS (
    SELECT a, b FROM common JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * common.n >= 80 * (x.n + y.n - common.n)),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, coalesce(sizes.n, 0) AS n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY doc_id)
LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT a AS doc_id, count(*) AS n_links FROM links GROUP BY a) USING (doc_id)
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, x.vec_id, list_inner_product(q.vector, x.vector)::BIGINT AS score
    FROM vectors q JOIN vectors x ON q.vec_id <> x.vec_id
    WHERE q.vec_id % 50 = 0)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id,
       score
FROM scores QUALIFY rank <= 5
"""

_PADDING = "' ' || chr(9) || chr(11) || chr(12) || chr(13)"

TEXTS_WITHOUT_BOILERPLATE = rf"""
WITH texts AS (
    SELECT *, row_number() OVER (ORDER BY source, text) AS page,
           dense_rank() OVER (ORDER BY source) AS host,
           count(*) OVER (PARTITION BY source) AS n_pages,
           string_split(text, chr(10)) AS lines
    FROM (SELECT DISTINCT source, text FROM documents)),
clauses AS (
    SELECT page, host, n_pages, trim(clause, {_PADDING}) AS core
    FROM (SELECT page, host, n_pages,
                 unnest(string_split_regex(text, '[\r\n.,;:!?。，]')) AS clause
          FROM texts)),
clause_counts AS (SELECT host, core, count(DISTINCT page) AS n FROM clauses GROUP BY ALL),
shares AS (
    SELECT page, sum(if(n >= 5 AND n / n_pages > 0.01, strlen(core), 0))
                 / greatest(sum(strlen(core)), 1) AS repeated
    FROM clauses JOIN clause_counts USING (host, core) GROUP BY page),
numbered AS (
    SELECT page, host, n_pages, unnest(lines) AS line, unnest(range(len(lines))) AS place
    FROM texts),
lines AS (SELECT *, trim(line, {_PADDING}) AS core FROM numbered),
counts AS (
    SELECT host, core, count(DISTINCT page) FILTER (repeated < 0.8) AS n,
           count(DISTINCT page) FILTER (repeated <= 0.5) AS n_originals
    FROM lines JOIN shares USING (page) GROUP BY ALL),
judged AS (
    SELECT page, line, place, core <> '' AND n >= 5 AND n / n_pages > 0.01 AS likely,
           core <> '' AND n_originals >= 5 AND n_originals / n_pages > 0.01 AS certain
    FROM lines JOIN counts USING (host, core)),
lengths AS (
    SELECT page, sum(length(line) + 1) - 1 AS whole,
           coalesce(sum(length(line) + 1) FILTER (NOT likely) - 1, 0) AS rest
    FROM judged GROUP BY page),
decided AS (
    SELECT *, if((whole - rest) / greatest(whole, 1) >= 0.8, certain, likely) AS dropped
    FROM judged JOIN lengths USING (page)),
rebuilt AS (
    SELECT page,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text,
           count(*) AS n_lines,
           count(*) FILTER (dropped) AS n_dropped
    FROM decided GROUP BY page)
SELECT doc_id, d.source, rebuilt.text,
       coalesce(n_lines, 0)::INT AS n_lines, coalesce(n_dropped, 0)::INT AS n_dropped
FROM documents d
LEFT JOIN texts t ON d.source IS NOT DISTINCT FROM t.source AND d.text = t.text
LEFT JOIN rebuilt USING (page)
"""
