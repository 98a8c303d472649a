SELECT crimes, available_months, year::VARCHAR AS years FROM monthly_homicides
