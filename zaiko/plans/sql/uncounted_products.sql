WITH {{slots}}, {{table_lines}},
counts AS (SELECT *, slot_no = max(slot_no) OVER (PARTITION BY store_code) AS is_newest FROM t_valid),
counted AS (SELECT c.store_code, c.slot_no, c.is_newest, l.code, CAST(sum(l.qty) AS BIGINT) AS qty
            FROM counts c JOIN t_lines l ON l.upload_id = c.upload_id GROUP BY ALL)
SELECT c.store_code, m.code, m.product, m.shelf,
       (SELECT max(slot_no) FROM counted e WHERE e.store_code = c.store_code AND e.code = m.code) AS last_slot_no,
       (SELECT arg_max(qty, slot_no) FROM counted e WHERE e.store_code = c.store_code AND e.code = m.code) AS last_qty
FROM counts c JOIN t_master m ON m.upload_id = c.upload_id
WHERE c.is_newest AND NOT EXISTS (FROM counted e WHERE e.is_newest AND e.store_code = c.store_code AND e.code = m.code)
