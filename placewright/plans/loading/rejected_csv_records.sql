SELECT line_id, file_name, reason FROM {{judged_csv_records}} WHERE reason IS NOT NULL
