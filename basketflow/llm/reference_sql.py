"""Plain SQL for corpus jobs whose results SQL can state, over the same tables."""

SOURCE_DIVERGENCE = r"""
WITH docs AS (
    SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source, row_number() OVER () AS doc,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT lang, source, doc, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS lang_n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), counts AS (
    SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL
), grid AS (
    SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n, k.lang_n
    FROM (SELECT DISTINCT lang, source FROM docs) g JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)
), shares AS (
    SELECT lang, source, term, n,
           1 + (1000000000::HUGEINT * (n + 5)) // (sum(n) OVER own + 5 * count(*) OVER own) AS p,
           1 + (1000000000::HUGEINT * (lang_n + 5)) // (sum(lang_n) OVER own + 5 * count(*) OVER own) AS q
    FROM grid WINDOW own AS (PARTITION BY lang, source)
), found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
    FROM (SELECT DISTINCT lang, source FROM docs) a JOIN (SELECT DISTINCT lang, source FROM docs) b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN (
        SELECT x.lang, x.source, y.source AS item, sum(abs(x.p - y.p)) AS value
        FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term GROUP BY ALL
    ) d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found)
WHERE part = 'pair' OR rank <= 50
"""
