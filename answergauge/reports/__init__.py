"""Reports for Product, Customer Success, Sales and Leadership, plus the dashboard datasets."""
