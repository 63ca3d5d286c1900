WITH typed AS (
    SELECT
        request_id,
        lower(regexp_replace(coalesce(tipo_carga, 'Incremental'), '^\s+|\s+$', '', 'g')) AS mode,
        regexp_replace(coalesce(fecha_carga, '2025-06-30'), '^\s+|\s+$', '', 'g') AS day,
        if(day SIMILAR TO '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}' AND day NOT LIKE '0000%',
           try_cast(day AS DATE), NULL) AS load_date
    FROM load_requests
), judged AS (
    SELECT
        request_id,
        CASE
            WHEN mode NOT IN ('historico', 'incremental') THEN 'bad_mode'
            WHEN load_date IS NULL THEN 'bad_date'
            ELSE 'ok'
        END AS verdict,
        if(verdict = 'ok', mode, NULL) AS load_mode,
        if(load_mode = 'incremental', date_trunc('month', load_date) - INTERVAL 2 MONTH, NULL)::DATE AS first_month,
        if(load_mode = 'incremental', date_trunc('month', load_date), NULL)::DATE AS last_month
    FROM typed
), purchases AS (SELECT periodo FROM @silver_purchases_full), fact AS (SELECT periodo FROM @named_fact)
SELECT
    *,
    if(verdict = 'ok', (
        SELECT count(*) FROM purchases WHERE load_mode = 'historico' OR periodo BETWEEN first_month AND last_month
    ), NULL) AS purchase_rows,
    if(verdict = 'ok', (
        SELECT count(*) FROM fact WHERE load_mode = 'historico' OR periodo BETWEEN first_month AND last_month
    ), NULL) AS fact_rows
FROM judged
