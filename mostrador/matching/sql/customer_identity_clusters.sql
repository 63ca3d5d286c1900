WITH RECURSIVE shown AS (
    SELECT DISTINCT
        cliente_id,
        trim(split_part(raw.cliente_code, '-', -1), ' ') AS written,
        if(contains(raw.cliente_code, '-') AND written NOT SIMILAR TO '0*',
           repeat('0', 8 - length(written)) || written, NULL) AS document
    FROM @typed_purchases
    WHERE cliente_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.cliente_id AS one, b.cliente_id AS other
    FROM shown AS a JOIN shown AS b USING (document)
), reached AS (
    SELECT cliente_id, cliente_id AS member FROM shown
    UNION
    SELECT cliente_id, other FROM reached JOIN links ON member = one
)
SELECT cliente_id, min(member) AS master_id, count(*) AS cluster_size FROM reached GROUP BY cliente_id
