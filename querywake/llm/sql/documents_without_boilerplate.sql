WITH lines AS (
    SELECT doc_id, source, place, line, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
), sites AS (
    SELECT source, count(*) AS site_pages FROM documents GROUP BY source
), boilerplate AS (
    SELECT lines.source, content
    FROM lines JOIN sites ON lines.source IS NOT DISTINCT FROM sites.source
    WHERE content <> ''
    GROUP BY lines.source, content, site_pages
    HAVING count(DISTINCT doc_id) >= 3 AND 100 * count(DISTINCT doc_id) > 2 * site_pages
), cleaned AS (
    SELECT doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (boilerplate.content IS NULL), '') AS text,
        count(*) AS n_lines,
        count(boilerplate.content) AS n_removed
    FROM lines LEFT JOIN boilerplate
        ON lines.source IS NOT DISTINCT FROM boilerplate.source AND lines.content = boilerplate.content
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
