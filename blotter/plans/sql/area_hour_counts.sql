SELECT crimes, geo_id, dow, month, dates, hours FROM hourly_homicides
