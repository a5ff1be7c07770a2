WITH dated AS (
    SELECT job_id, inline_sql,
        CASE layout WHEN 'anomes' THEN DATE '2024-02-01' WHEN 'ano' THEN DATE '2024-01-01'
            ELSE DATE '2024-02-29' END AS d,
        map_concat(MAP {'{' || coalesce(layout, '') || '}': form}, MAP {
            '{anomesdia}': '{0}{1:02d}{2:02d}', '{anomes}': '{0}{1:02d}',
            '{data}': '{0}-{1:02d}-{2:02d}',
            '{year}': '{0}', '{month}': '{1:02d}', '{day}': '{2:02d}'
        }) AS forms,
        regexp_extract_all(inline_sql, '\{[A-Za-z_]\w*\}|\{|[^{]+') AS pieces,
        list_distinct(regexp_extract_all(inline_sql, '\{[A-Za-z_]\w*\}')) AS used
    FROM @jobs
    WHERE inline_sql IS NOT NULL
),
bound AS (
    SELECT job_id, list_sort([p[2:-2] FOR p IN used IF forms[p] IS NULL]) AS missing,
        [if(list_contains(used, p), format(forms[p], year(d), month(d), day(d)), p)
            FOR p IN pieces] AS filled
    FROM dated
)
SELECT job_id,
    CASE WHEN len(missing) = 0 THEN rtrim(regexp_replace(
        coalesce(array_to_string(filled, ''), ''), '^[[:space:]]+|[[:space:]]+$', '', 'g'
    ), ';') END AS rendered_sql,
    coalesce(array_to_string(missing, ','), '') AS missing_variables
FROM bound
