"""DuckDB reference SQL for the query outputs that do not depend on a learned model.

These statements use brute-force all-pairs comparisons and are not meant to scale, so that they
validate the Spark code independently instead of mirroring its implementation.
"""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _ascii_lower_sql(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _connected_components_ctes(table: str, key: str) -> str:
    """Build CTEs that assign each row a `component_id` from the symmetric edge list `links`."""
    return f"""reached AS (
            SELECT {key}, {key} AS other FROM {table}
            UNION SELECT {key}, links.other FROM reached JOIN links ON reached.other = links.one),
        components AS (SELECT {key}, min(other) AS component_id FROM reached GROUP BY ALL)"""


URL_RULE_MATCHES_SQL = f"""
    WITH parts AS (
        SELECT page_id, {_ascii_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages),
    rules(domain, prefix) AS (
        VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/'))
    SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
    FROM parts
    LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    GROUP BY ALL"""

NEAR_DUPLICATE_DOCUMENTS_SQL = f"""
    WITH RECURSIVE
        worded AS (
            SELECT doc_id, {_WORDS_SQL} AS w
            FROM (SELECT doc_id, {_ascii_lower_sql("text")} AS text FROM documents)),
        sets AS (
            SELECT doc_id, list_distinct([
                concat_ws(' ', w[n + 1], w[n + 2], w[n + 3], w[n + 4], w[n + 5])
                FOR n IN range(greatest(len(w) - 4, least(len(w), 1)))]) AS shingles
            FROM worded),
        postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
        links AS (
            SELECT a.doc_id AS one, b.doc_id AS other
            FROM postings a JOIN postings b USING (shingle)
            GROUP BY a.doc_id, b.doc_id, a.size, b.size
            HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
        {_connected_components_ctes("documents", "doc_id")}
    SELECT doc_id, len(shingles) AS n_shingles, component_id
    FROM sets JOIN components USING (doc_id)"""

ARCHIVED_PAGES_SQL = """
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        if(payload_bytes >= 1000 AND page_id < latest, 'revisit', 'response') AS record_type,
        if(record_type = 'revisit', latest, NULL) AS refers_to
    FROM (SELECT page_id, payload, max(page_id) OVER (PARTITION BY payload) AS latest
          FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))"""

DOCUMENT_COUNTS_SQL = rf"""
    WITH worded AS (
        SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_SQL} AS w,
            [line FOR line IN string_split(whole, chr(10))
             IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents),
    windows AS (
        SELECT doc_id, unnest(range(1, len(w) - 1)) AS place,
            unnest([w[n:n + 2] FOR n IN range(1, len(w) - 1)]) AS words
        FROM worded),
    repeats AS (
        SELECT doc_id, count(DISTINCT place + step) AS n
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1),
            range(3) AS steps(step)
        GROUP BY ALL)
    SELECT doc_id, len(w) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM worded LEFT JOIN repeats USING (doc_id)"""

EMBEDDING_GROUPS_SQL = f"""
    WITH RECURSIVE
        usable AS (
            SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
            WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
                AND len([x FOR x IN embedding IF x <> 0]) > 0),
        links AS (
            SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b USING (label)
            WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98),
        {_connected_components_ctes("embeddings", "vec_id")}
    SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links, component_id,
        vec_id = component_id AS kept
    FROM components"""
