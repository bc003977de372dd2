-- Per day, the confusion counts, and the area under the ROC curve from the events' mean ranks.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY day ORDER BY probability)
                  + (count(*) OVER (PARTITION BY day, probability) - 1) / 2 AS place
    FROM {{hypotension_outcomes}}
    WHERE result IN ('0', '1')
)
SELECT day, count(*) FILTER (result = '1' AND event) AS true_positives,
       count(*) FILTER (result = '1' AND NOT event) AS false_positives,
       count(*) FILTER (result = '0' AND event) AS false_negatives,
       count(*) FILTER (result = '0' AND NOT event) AS true_negatives,
       (avg(place) FILTER (event) - (count(*) FILTER (event) + 1) / 2)
           / nullif(count(*) FILTER (NOT event), 0) AS auc
FROM ranked
GROUP BY day
