-- uses: ordered_fixes
SELECT * EXCLUDE (reported_type, source_file, file_date, minute_ts, place) FROM ordered_fixes
