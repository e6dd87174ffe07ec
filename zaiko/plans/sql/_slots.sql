ranked_uploads AS (
  SELECT u.*,
         row_number() OVER (PARTITION BY store_code, slot_no
                            ORDER BY uploaded_at DESC NULLS LAST, upload_id DESC) AS slot_rank,
         count(*) OVER (PARTITION BY store_code, slot_no) AS slot_uploads
  FROM uploads u
),
chosen AS (SELECT * FROM ranked_uploads WHERE slot_rank = 1)
