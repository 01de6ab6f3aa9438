WITH loaded AS (
    SELECT id, title, version, length(coalesce(markup, '')) AS html_chars FROM ({{latest_landed}})
)
SELECT unnest(['optional', 'required']) AS scenario, * FROM loaded
UNION ALL
SELECT 'optional', id, title, version, NULL FROM stored_pages ANTI JOIN loaded USING (id)
