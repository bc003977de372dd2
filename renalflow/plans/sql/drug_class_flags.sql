-- The drug classes among each patient's orders in force.
SELECT patientid,
       bool_or(atc_code = 'C09CA')::INT AS arbs_c09ca,
       bool_or(atc_code = 'C07AG')::INT AS betablocker_c07ag,
       bool_or(atc_code = 'C08CA')::INT AS calciumchannelblocker_c08ca,
       bool_or(atc_code = 'C03CA')::INT AS diuretics_c03ca,
       bool_or(atc_code = 'A10AB')::INT AS insulin_a10ab,
       bool_or(atc_code = 'C01DA')::INT AS nitrates_c01da
FROM drug_orders JOIN price_codes USING (feecode)
WHERE onflag = '1' AND patientid IS NOT NULL
  AND atc_code IN ('C09CA', 'C07AG', 'C08CA', 'C03CA', 'A10AB', 'C01DA')
GROUP BY patientid
