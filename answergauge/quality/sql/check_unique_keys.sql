select * from {appended.repeated_keys}
