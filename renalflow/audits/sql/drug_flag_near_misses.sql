-- Drug classes that a patient's codes resemble but never equal.
SELECT patientid, drug_class, count(DISTINCT feecode) AS fee_codes, min(atc_code) AS example_code
FROM drug_orders
JOIN price_codes USING (feecode)
JOIN (SELECT unnest(['C09CA', 'C07AG', 'C08CA', 'C03CA', 'A10AB', 'C01DA']) AS drug_class)
    ON starts_with(upper(trim(atc_code, ' ')), drug_class)
WHERE onflag = '1' AND patientid IS NOT NULL
GROUP BY patientid, drug_class
HAVING bool_and(atc_code != drug_class)
