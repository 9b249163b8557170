select * from {appended.events_of_unknown_users}
