SELECT file_id, file_name, kind, min(file_id) OVER (PARTITION BY kind, content) AS first_file_id
FROM feed_files
QUALIFY file_id > first_file_id
