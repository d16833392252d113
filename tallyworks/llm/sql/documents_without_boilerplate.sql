WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT doc_id, source,
               unnest(string_split(text, chr(10))) AS line,
               generate_subscripts(string_split(text, chr(10)), 1) AS line_no
        FROM documents
    )
), marked AS (
    SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 10 AS boilerplate FROM lines
), cleaned AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT boilerplate), '') AS text,
           count(*) FILTER (boilerplate) AS lines_removed
    FROM marked
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, lang, source, length(cleaned.text) AS n_chars, coalesce(lines_removed, 0) AS lines_removed
FROM documents
LEFT JOIN cleaned USING (doc_id)
