WITH stripped_markup AS (
    SELECT markup, regexp_replace(regexp_replace(regexp_replace(coalesce(markup, ''),
        '<br[{{space}}]*/?>|</(p|div|h[1-6]|li|tr|td|th|table|blockquote)>', ' ', 'gi'),
        '<li[^>]*>', '- ', 'gi'),
        '<[^>]+>', ' ', 'g') AS text
    FROM (SELECT DISTINCT markup FROM _INPUT_)
), piece_lists AS (
    SELECT md5(coalesce(markup, '')) AS digest,
        any_value(regexp_extract_all(text, '&#\d+;?|&#[xX][[:xdigit:]]+;?|&\w*;?|[^&]+')) AS list
    FROM stripped_markup
    GROUP BY digest
), pieces AS (
    SELECT digest, unnest(list) AS piece, generate_subscripts(list, 1) AS place FROM piece_lists
), entity AS (
    SELECT name, coalesce(array_to_string(list_transform(codes, lambda c: chr(c)), ''), '') AS text
    FROM ({{entities}}) AS known(name, codes)
), codes AS (
    SELECT DISTINCT piece,
        CASE WHEN piece LIKE '&#%' THEN try_cast('0' || lower(rtrim(piece[3:], ';')) AS INT) END AS code
    FROM pieces
    WHERE piece LIKE '&%'
), decoded AS (
    SELECT piece, arg_max(text || piece[length(name) + 2:], length(name)) AS text
    FROM codes JOIN entity ON starts_with(piece, '&' || name)
    WHERE piece NOT LIKE '&#%'
    GROUP BY piece
    UNION ALL
    SELECT piece, coalesce(text, chr(CASE
        WHEN code <= 1114111 AND code NOT BETWEEN 55296 AND 57343 THEN code ELSE 65533 END))
    FROM codes LEFT JOIN entity ON name = '#' || code
    WHERE piece LIKE '&#%'
), texts AS (
    SELECT digest, regexp_replace(string_agg(coalesce(text, piece), '' ORDER BY place),
        '[{{space}}][{{space}}]+|[\t\n\xA0]', ' ', 'g') AS plain
    FROM pieces LEFT JOIN decoded USING (piece)
    GROUP BY digest
)
SELECT given.*, {{stripped: coalesce(plain, '')}} AS content
FROM _INPUT_ AS given LEFT JOIN texts ON digest = md5(given.markup)
