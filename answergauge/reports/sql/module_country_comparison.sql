select * exclude (is_by_country) from {period_comparisons} where is_by_country
