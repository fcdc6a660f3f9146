p AS (SELECT * FROM po WHERE code IS NOT NULL AND post_date >= DATE '2022-12-01' AND post_date < DATE '2023-01-01'),
g AS (SELECT code, count(*) AS postings, count(DISTINCT inv) AS invoices FROM p GROUP BY code),
a AS (SELECT code, string_agg(DISTINCT profile, ', ' ORDER BY profile) AS allowed_by FROM profile_codes GROUP BY code)
SELECT g.code, c.code IS NOT NULL AS in_dictionary, a.allowed_by, g.postings, g.invoices
FROM g LEFT JOIN codes c ON g.code = c.code LEFT JOIN a ON g.code = a.code
WHERE c.code_desc IS NULL
