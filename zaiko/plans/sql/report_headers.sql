WITH {{slots}}, {{table_lines}}, {{workbooks}}, {{sequences}},
per_store AS (
  SELECT store_code, list(CAST(slot_no AS VARCHAR) || '番目(' || file_name || ')' ORDER BY slot_no) AS snapshot_labels,
         count(*) AS n
  FROM all_seq WHERE n_snap >= 2 GROUP BY store_code
)
SELECT store_code,
       list_transform(range(n), lambda i: CASE WHEN n = 1 THEN '在庫' WHEN i = 0 THEN '旧在庫' WHEN i = n - 1 THEN '新在庫'
                                          ELSE '中間在庫' || CAST(i AS VARCHAR) END) AS quantity_labels,
       snapshot_labels,
       ['商品名', '棚番', '増減数', '変動率(%)'] AS fixed_labels
FROM per_store
