select * from {appended.missing_values}
