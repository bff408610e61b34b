SELECT query_category, term, if(count(interest) = 0, 50, greatest(trunc(avg(interest)), 5))::INT AS score
FROM (SELECT DISTINCT * FROM tracked_terms) LEFT JOIN term_interest USING (term)
GROUP BY query_category, term
