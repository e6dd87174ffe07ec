WITH {{history}}
SELECT h.run_seq, c.store_code, c.product, c.shelf, c.quantities, c.delta, c.rate_label, c.position
FROM h_numbered h JOIN cmp_ranked c USING (store_code)
