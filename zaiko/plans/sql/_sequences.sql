all_valid AS (SELECT * FROM t_valid UNION ALL SELECT * FROM wb_valid),
all_seq AS (
  SELECT v.*, min(slot_no) OVER w AS oldest, max(slot_no) OVER w AS newest, CAST(count(*) OVER w AS INTEGER) AS n_snap
  FROM all_valid v WINDOW w AS (PARTITION BY store_code)
)
