WITH compared AS (
    SELECT geo_id, 'total_pop' AS measure, total_pop AS stated, male_pop + female_pop AS summed FROM area_profiles
    UNION
    SELECT geo_id, 'civilian_labor_force', civilian_labor_force, employed_pop + unemployed_pop FROM area_profiles
    UNION
    SELECT geo_id, 'households', households,
           income_less_10000 + income_10000_14999 + income_15000_19999 + income_20000_24999 + income_25000_29999
           + income_30000_34999 + income_35000_39999 + income_40000_44999 + income_45000_49999 + income_50000_59999
           + income_60000_74999 + income_75000_99999 + income_100000_124999 + income_125000_149999
           + income_150000_199999 + income_200000_or_more
    FROM area_profiles
)
SELECT * FROM compared WHERE isfinite(stated - summed) AND abs(stated - summed) > 0.5
