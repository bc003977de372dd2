-- The static features of the example date.
SELECT * EXCLUDE (day) FROM {{static_features}} WHERE day = DATE '2024-03-01'
