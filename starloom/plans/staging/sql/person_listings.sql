-- Each person once per extract, with the extract's number and the values as they are compared.
SELECT DISTINCT
    id,
    extract_date,
    dense_rank() OVER (ORDER BY extract_date) - 1 AS run,
    extract_date = max(extract_date) OVER () AS is_newest,
    givenname,
    familyname,
    lower(rtrim(givenname, ' ')) AS given,
    lower(rtrim(familyname, ' ')) AS family,
    birthdate::DATE AS born
FROM person_extract
