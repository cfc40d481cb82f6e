SELECT activity_id, standard_value, pchembl_value,
       regexp_replace(standard_value, '[^0-9.]', '', 'g') AS standard_value_digits,
       regexp_replace(pchembl_value, '[^0-9.]', '', 'g') AS pchembl_value_digits
FROM activities
