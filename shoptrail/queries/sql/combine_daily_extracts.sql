SELECT strftime(file_date, '%Y-%m') AS extract_month, * EXCLUDE (file_path, file_date) FROM accepted_records
