WITH {{workbooks}}
SELECT upload_id, sheet_role, role, position, header FROM wb_bindings
