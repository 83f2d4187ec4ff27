-- uses: typed_reports
SELECT * EXCLUDE (reported_type, source_file, file_date) FROM typed_reports
