select * from {quality_weekly}
