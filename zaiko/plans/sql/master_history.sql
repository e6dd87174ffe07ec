WITH {{slots}}, {{table_lines}},
counts AS (SELECT *, row_number() OVER (PARTITION BY store_code ORDER BY slot_no) AS count_no,
                  count(*) OVER (PARTITION BY store_code) AS n FROM t_valid),
listed AS (
  SELECT c.*, m.code, m.product, m.shelf,
         count_no - row_number() OVER (PARTITION BY store_code, code, product, shelf ORDER BY count_no) AS island
  FROM counts c JOIN t_master m ON m.upload_id = c.upload_id
)
SELECT store_code, code, min(slot_no) AS from_slot_no, max(slot_no) AS to_slot_no, product, shelf, max(count_no) = any_value(n) AS current
FROM listed GROUP BY store_code, code, product, shelf, island
