-- The predictions with repeats folded and their scores as numbers.
WITH folded AS (
    SELECT min(id) AS id, * EXCLUDE (id), count(*) AS copies FROM predictions GROUP BY ALL
),
typed AS (
    SELECT *, [result, probability, threshold] AS texts,
           [if(text SIMILAR TO '[+-]?[0-9]*([0-9][.,]?|[.,][0-9])[0-9]*([eE][+-]?[0-9]+)?',
               try_cast(replace(text, ',', '.') AS DOUBLE), NULL)
            FOR text IN [result, probability, threshold]] AS numbers
    FROM folded
)
SELECT id, patientid, patientuuid, category, numbers[1] AS result, numbers[2] AS probability,
       numbers[3] AS threshold, predictiondate, copies,
       list_count(numbers) < list_count(texts) AS unreadable
FROM typed
