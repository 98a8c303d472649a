SELECT crimes, available_months, year FROM monthly_homicides
