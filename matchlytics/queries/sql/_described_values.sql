-- The non-null JSON values v of a relation called extras, by kind.
SELECT * EXCLUDE (v),
       CASE WHEN json_type(v) = 'VARCHAR' THEN 'string'
            WHEN json_type(v) IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(json_type(v))
            ELSE 'number' END AS kind,
       if(kind = 'number', TRY_CAST(v AS DOUBLE), NULL) AS number_value,
       if(kind IN ('string', 'boolean'), v ->> '$', NULL) AS text_value
FROM extras
WHERE json_type(v) <> 'NULL'
