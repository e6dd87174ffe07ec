WITH {{workbooks}}
SELECT upload_id, sheet_count, main_sheet_no, master_sheet_no FROM wb_roles
