-- The sodium and potassium typed into each plan.
SELECT hdid, hddate, target_sodium, target_potassium,
       (na != '' AND target_sodium IS NULL OR k != '' AND target_potassium IS NULL) IS TRUE
           AS malformed
FROM {{plan_numbers}}
