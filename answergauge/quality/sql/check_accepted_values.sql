select * from {appended.unaccepted_values}
