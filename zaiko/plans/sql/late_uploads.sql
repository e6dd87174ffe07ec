SELECT u.upload_id, u.store_code, u.slot_no, u.uploaded_at, count(*) AS overtaken_by, max(o.slot_no) AS latest_overtaker_slot
FROM uploads u JOIN uploads o ON o.store_code = u.store_code AND o.slot_no > u.slot_no AND o.uploaded_at < u.uploaded_at
WHERE u.uploaded_at IS NOT NULL
GROUP BY u.upload_id, u.store_code, u.slot_no, u.uploaded_at
