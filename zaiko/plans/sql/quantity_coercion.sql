SELECT DISTINCT qty_raw,
       CASE WHEN regexp_full_match(qty_raw, '<NUMBER>')
            THEN coalesce(TRY_CAST(trunc(TRY_CAST(trim(qty_raw, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) AS BIGINT), 0)
            ELSE 0 END AS qty,
       coalesce(regexp_full_match(qty_raw, '<NUMBER>'), false) AS is_number
FROM stock_counts
