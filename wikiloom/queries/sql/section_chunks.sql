WITH split_pages AS (
    SELECT id, string_split(
        regexp_replace(coalesce(markup, ''), '<h[1-6][>{{space}}]', md5(id) || '\0', 'gi'), md5(id)
    ) AS all_sections
    FROM ({{latest_landed}})
), sections AS (
    SELECT id AS page_id, generate_subscripts(all_sections, 1) - 1 AS section,
        unnest(all_sections) AS markup
    FROM split_pages
), openings AS (
    SELECT page_id, section, regexp_extract(markup, '(?is)^.*?</h[1-6]>') AS markup
    FROM sections
    WHERE section > 0 AND regexp_matches(markup, '(?i)</h[1-6]>')
), headings AS (
    SELECT page_id, section, content AS heading FROM ({{with_plain_text: openings}})
), section_texts AS (
    SELECT page_id, section, content FROM ({{with_plain_text: sections}})
)
SELECT page_id, section, chunk_index, heading, chunk_text
FROM ({{windows: section_texts}}) LEFT JOIN headings USING (page_id, section)
