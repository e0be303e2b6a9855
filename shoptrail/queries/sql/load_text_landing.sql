SELECT coalesce(COLUMNS(* EXCLUDE (file_path, file_date)), '') AS "\0" FROM accepted_records
