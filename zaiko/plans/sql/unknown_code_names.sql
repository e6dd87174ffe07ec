WITH {{slots}}, {{table_lines}},
unknown AS (
  SELECT DISTINCT v.store_code, l.code FROM t_looked l JOIN t_valid v USING (upload_id) WHERE NOT l.registered
),
names AS (
  SELECT m.code, m.product, count(DISTINCT m.upload_id) AS uploads
  FROM t_master m JOIN t_valid v USING (upload_id) GROUP BY m.code, m.product
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY uploads DESC, product) AS place,
         count(*) OVER (PARTITION BY code) AS n
  FROM names
)
SELECT u.store_code, u.code, p.product, coalesce(p.uploads, 0) AS uploads, coalesce(p.n - 1, 0) AS other_names
FROM unknown u LEFT JOIN placed p ON p.code = u.code AND p.place = 1
