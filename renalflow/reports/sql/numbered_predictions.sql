-- The predictions that name a model, with their probability as p and their threshold as t.
SELECT *, predictiondate::DATE AS day,
       if(probability SIMILAR TO '[0-9.eE+-]+', try_cast(probability AS DOUBLE), NULL) AS p,
       if(threshold SIMILAR TO '[0-9.eE+-]+', try_cast(threshold AS DOUBLE), NULL) AS t
FROM predictions
WHERE category IS NOT NULL
