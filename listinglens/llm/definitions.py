"""DuckDB reference queries for testing the operators whose results can be expressed in SQL."""

BASE_STATISTICS = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), word AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), three_words AS (
    SELECT row_no, place,
        word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward AS spelled
    FROM word
    WINDOW onward AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM three_words WHERE spelled IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, spelled) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n_repeat_words
    FROM repeated, range(3) AS steps(step) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered.n_repeat_words, 0) AS n_repeat_words,
    len(words) < 50 OR 100 * coalesce(covered.n_repeat_words, 0) > 50 * len(words) AS base_failed
FROM split LEFT JOIN covered USING (row_no)
"""

URL_RULE_MATCHES = r"""
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM parts LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

SOURCE_DIVERGENCES = r"""
WITH docs AS (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang,
        coalesce(source, '') AS source,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
), counts AS (
    SELECT lang, source, term, count(*) AS n, count(DISTINCT row_no) AS n_docs
    FROM (
        SELECT row_no, lang, source,
            unnest(regexp_extract_all(body, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM docs
    )
    GROUP BY ALL
), kept AS (
    SELECT lang, term,
        1 + 1000000000 * (sum(n) + 1) // sum(sum(n) + 1) OVER (PARTITION BY lang) AS q
    FROM counts GROUP BY lang, term HAVING sum(n_docs) >= 3
), groups AS (
    SELECT DISTINCT lang, source FROM docs
), shares AS (
    SELECT lang, source, term, q, n,
        1 + 1000000000 * (coalesce(n, 0) + 1)
            // sum(coalesce(n, 0) + 1) OVER (PARTITION BY lang, source) AS p
    FROM groups JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)
), sums AS (
    SELECT lang, own.source, peer.source AS item,
        sum((own.p - peer.p) * (own.p - peer.p) // peer.p) AS value
    FROM shares AS own JOIN shares AS peer USING (lang, term)
    GROUP BY ALL
), parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM groups JOIN groups AS peers(lang, item) USING (lang)
    LEFT JOIN sums USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 200
"""

# Expects an ``occurrences`` table with one ``word`` per row. Two words are neighbors if deleting a
# letter from one of them, or from both at the same position, makes them equal.
SPELLING_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 7 GROUP BY word HAVING n >= 2
), shortened AS (
    SELECT word, place, substr(word, 1, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
), near AS (
    SELECT a.word, b.word AS other FROM shortened AS a JOIN shortened AS b USING (place, rest)
    WHERE a.word <> b.word
    UNION SELECT word, rest FROM shortened WHERE rest IN (SELECT word FROM words)
    UNION SELECT rest, word FROM shortened WHERE rest IN (SELECT word FROM words)
), best AS (
    SELECT near.word, count(*) AS n_near, max(n) AS best_n,
        first(other ORDER BY n DESC, other) AS best_word
    FROM near JOIN words ON other = words.word GROUP BY near.word
), formed AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
        if(best_n >= 10 * n, best_word, NULL) AS form, if(best_n >= 10 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)
), roots AS (
    SELECT word, word AS root FROM formed WHERE form IS NULL
    UNION ALL SELECT formed.word, root FROM formed JOIN roots ON form = roots.word
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN roots USING (word)
"""
