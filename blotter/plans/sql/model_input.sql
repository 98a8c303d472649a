SELECT * EXCLUDE (dates) REPLACE (
    coalesce(median_age, 0) AS median_age,
    coalesce(median_rent, 0) AS median_rent,
    coalesce(income_per_capita, 0) AS income_per_capita
)
FROM hourly_homicides LEFT JOIN area_profiles USING (geo_id)
