select * exclude (is_total) from {weekly_figures} where not is_total
