WITH split AS (
    SELECT line_id, file_name,
        [nullif(regexp_replace(trim(field, ' '), '(?s)^"(.*)"$', '\1'), '')
            FOR field IN string_split(line_text, ',')] AS f
    FROM entry_file_lines
    WHERE line_text <> '' AND NOT starts_with(line_text, 'entry_id,')
), assessed AS (
    SELECT *, CASE
        WHEN len(f) <> 10 THEN 'field_count'
        WHEN list_contains(flatten([
            [regexp_full_match(x, '[0-9]{1,18}') FOR x IN f[1:3]],
            [regexp_full_match(x, '-?[0-9]{1,7}(\.[0-9]{1,2})?') FOR x IN [f[5], f[7]]],
            [lower(x) IN ('true', 't', '1', 'false', 'f', '0') FOR x IN [f[6], f[8]]],
            [regexp_full_match(x, '\d{4}-\d\d-\d\d \d\d:[0-5]\d:[0-5]\d')
                AND x[1:4] <> '0000' AND x[12:13] < '24' AND try_cast(x[1:10] AS DATE) IS NOT NULL
                FOR x IN [f[4] || ' 00:00:00', f[9], f[10]] IF x IS NOT NULL]
        ]), false) THEN 'bad_value'
        WHEN list_count(f[1:4]) < 4 THEN 'missing_value'
        ELSE 'ok' END AS verdict
    FROM split
)
SELECT line_id, file_name, verdict, v[1]::BIGINT AS entry_id, v[2]::BIGINT AS project_id,
    v[3]::BIGINT AS employee_id, v[4]::DATE AS entry_date, v[5]::DOUBLE AS hours,
    v[6]::BOOLEAN AS is_billable, v[7]::DOUBLE AS hourly_rate_usd, v[8]::BOOLEAN AS is_approved,
    v[9]::TIMESTAMP AS approved_at, v[10]::TIMESTAMP AS created_at
FROM (SELECT *, [if(verdict = 'ok', x, NULL) FOR x IN f] AS v FROM assessed)
