WITH {{table_comparison}},
counts AS (
  SELECT store_code, product, unnest(quantities).slot_no AS slot_no, unnest(quantities).qty AS qty FROM cmp_ranked
),
marked AS (
  SELECT *, count(*) FILTER (WHERE qty <> 0) OVER (PARTITION BY store_code, product ORDER BY slot_no) AS block,
         lead(qty) OVER (PARTITION BY store_code, product ORDER BY slot_no) AS next_qty
  FROM counts
)
SELECT store_code, product,
       min(slot_no) FILTER (WHERE qty = 0) AS from_slot_no,
       max(slot_no) AS to_slot_no,
       count(*) FILTER (WHERE qty = 0) AS snapshots,
       max(qty) AS qty_before,
       arg_max(struct_pack(q := next_qty), slot_no).q AS qty_after
FROM marked GROUP BY store_code, product, block
HAVING max(qty) >= 1 AND count(*) >= 2
