WITH {{slots}}
SELECT store_code, slot_no, upload_id, source, file_name, file_name IS NOT NULL AS has_file,
       CAST(slot_uploads - 1 AS INTEGER) AS replaced
FROM chosen
