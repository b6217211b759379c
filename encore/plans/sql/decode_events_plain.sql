-- Valid events decoded from distinct plain messages; bracketed values are rejected.
WITH msgs AS (
    SELECT DISTINCT ON (topic, "partition", "offset") * FROM listen_messages),
parsed AS (
    SELECT topic, "partition", "offset", value,
           CASE WHEN false THEN NULL
                ELSE value END AS body
    FROM msgs),
fields AS (
    SELECT *, string_split(body, ',') AS f FROM parsed),
checked AS (
    SELECT *,
        regexp_full_match(coalesce(f[1], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND TRY_CAST(f[1] AS DOUBLE) BETWEEN 0 AND 2147483647
            AND TRY_CAST(f[1] AS DOUBLE) = floor(TRY_CAST(f[1] AS DOUBLE)) AS ok1,
        regexp_full_match(coalesce(f[2], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND TRY_CAST(f[2] AS DOUBLE) BETWEEN 0 AND 2147483647
            AND TRY_CAST(f[2] AS DOUBLE) = floor(TRY_CAST(f[2] AS DOUBLE)) AS ok2,
        regexp_full_match(coalesce(f[3], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(f[3] AS DOUBLE)) AS ok3,
        regexp_full_match(coalesce(f[4], ''), '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL AS ok4
    FROM fields),
verdict AS (
    SELECT *,
        CASE WHEN value IS NULL OR value = '' THEN 'empty'
             WHEN value LIKE '%(%' OR value LIKE '%)%' THEN 'bracket'
             WHEN len(f) < 4 THEN 'fields'
             WHEN NOT (ok1 AND ok2) THEN 'code'
             WHEN NOT ok3 THEN 'count'
             WHEN NOT ok4 THEN 'tid'
        END AS reason
    FROM checked)
SELECT topic, "partition", "offset", CAST(TRY_CAST(f[1] AS DOUBLE) AS INTEGER) AS newuserid,
       CAST(TRY_CAST(f[2] AS DOUBLE) AS INTEGER) AS newsongid, TRY_CAST(f[3] AS DOUBLE) AS listen_count,
       TRY_CAST(f[4] AS BIGINT) AS tid
FROM verdict WHERE reason IS NULL
