SELECT * FROM position_reports
