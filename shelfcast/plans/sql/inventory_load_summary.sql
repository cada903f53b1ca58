WITH split AS (
    SELECT file_name, line_no, line,
           string_split(regexp_replace(line, '\r$', ''), ',') AS f
    FROM inventory_lines
), judged AS (
    SELECT *,
           CASE WHEN len(f) <> 4 THEN 'field_count'
                WHEN f[1] = '' OR f[2] = '' OR f[4] = '' THEN 'required_empty'
                WHEN list_bool_or([x <> '' AND NOT (regexp_full_match(x, '-?[0-9]+')
                                   AND TRY_CAST(x AS BIGINT) IS NOT NULL) FOR x IN f]) THEN 'not_integer'
           END AS reason
    FROM split
)
SELECT file_name, COUNT(*) AS lines, COUNT(*) FILTER (WHERE reason IS NULL) AS loaded,
       COUNT(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       COUNT(*) FILTER (WHERE reason IS NULL AND f[3] = '') AS null_quantity
FROM judged GROUP BY file_name
