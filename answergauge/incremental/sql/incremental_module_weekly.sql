select * from {merged.module_weekly}
