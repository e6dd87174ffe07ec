WITH {{slots}}, {{table_lines}}, {{workbooks}}, {{sequences}}
SELECT store_code, slot_no, upload_id, CAST(slot_no AS VARCHAR) || '番目(' || file_name || ')' AS label,
       slot_no = oldest AS is_oldest, slot_no = newest AS is_newest, n_snap AS snapshot_count, n_snap >= 2 AS comparable
FROM all_seq
