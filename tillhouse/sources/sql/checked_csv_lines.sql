-- Each data line of the nine feeds with its values as standard text in `v`, and `reason` if it is bad.
WITH declared AS ({{sources/csv_columns}}),
data_lines AS (
    SELECT split_part(path, '/', 1) AS folder, path, line_no, rtrim(line, chr(13)) AS line,
        ',[ \t\r]*("(?:[^"]|"")*"|(?:[^", \t\r\\]|\\.|\\$)(?:[ \t\r]*(?:[^, \t\r\\]|\\.|\\$))*|)[ \t\r]*' AS field
    FROM stage_csv
    WHERE line_no <> 1 AND regexp_matches(line, '[^ \t\r]') AND folder IN (SELECT folder FROM declared)
),
fields AS (
    SELECT folder, path, line_no, unnest(parts) AS written, generate_subscripts(parts, 1) AS position
    FROM (SELECT *, regexp_extract_all(',' || line, field, 1) AS parts FROM data_lines)
),
texts AS (
    SELECT *,
        CASE WHEN starts_with(written, '"') THEN replace(written[2:-2], '""', '"')
            ELSE regexp_replace(written, '\\(.)', '\1', 'g') END AS unwrapped,
        CASE WHEN unwrapped NOT IN ('NULL', 'null', '') THEN unwrapped END AS text
    FROM fields JOIN declared USING (folder, position)
),
typed AS (
    SELECT *,
        CASE
            WHEN kind = 'text' OR length(text) <= try_cast(kind AS INTEGER) THEN text
            WHEN kind = 'integer' AND regexp_full_match(text, '[+-]?\d+') THEN try_cast(text AS BIGINT)::VARCHAR
            WHEN kind LIKE 'decimal%' AND regexp_full_match(text, '[+-]?\d+(\.\d+)?') THEN
                CASE kind
                    WHEN 'decimal,18,2' THEN try_cast(text::DECIMAL(38, 2) AS DECIMAL(18, 2))::VARCHAR
                    WHEN 'decimal,10,2' THEN try_cast(text::DECIMAL(38, 2) AS DECIMAL(10, 2))::VARCHAR
                    WHEN 'decimal,10,6' THEN try_cast(text::DECIMAL(38, 6) AS DECIMAL(10, 6))::VARCHAR
                    WHEN 'decimal,5,2' THEN try_cast(text::DECIMAL(38, 2) AS DECIMAL(5, 2))::VARCHAR
                    WHEN 'decimal,5,3' THEN try_cast(text::DECIMAL(38, 3) AS DECIMAL(5, 3))::VARCHAR
                END
            WHEN kind = 'boolean' AND lower(text) IN ('true', 't', 'yes', 'y', 'on', '1') THEN 'true'
            WHEN kind = 'boolean' AND lower(text) IN ('false', 'f', 'no', 'n', 'off', '0') THEN 'false'
            WHEN kind = 'date' AND regexp_full_match(text, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d-[A-Za-z]{3}-\d{4}')
                THEN try_strptime(text, ['%Y-%m-%d', '%m/%d/%Y', '%d-%b-%Y'])::DATE::VARCHAR
            WHEN kind = 'timestamp' AND regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?')
                AND text[12:13] < '24' THEN try_cast(text AS TIMESTAMP)::VARCHAR
            WHEN kind = 'timestamp' AND regexp_full_match(text, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
                THEN try_strptime(text, '%m/%d/%Y %H:%M:%S')::VARCHAR
        END AS value,
        text IS NOT NULL AND value IS NULL AS faulty
    FROM texts
),
records AS (
    SELECT path, line_no, list(value ORDER BY position) AS v,
        arg_min(column_name, position) FILTER (WHERE faulty) AS faulty_column,
        arg_min(kind, position) FILTER (WHERE faulty) AS faulty_kind
    FROM typed
    GROUP BY ALL
)
SELECT folder, path, line, v,
    CASE
        WHEN NOT regexp_full_match(',' || line, '(?:' || field || ')+') THEN 'bad_quoting'
        WHEN regexp_full_match(faulty_kind, '\d+') THEN 'too_long'
        WHEN faulty_kind IS NOT NULL THEN 'bad_value'
    END AS reason,
    CASE WHEN reason <> 'bad_quoting' THEN faulty_column END AS column_name
FROM data_lines LEFT JOIN records USING (path, line_no)
