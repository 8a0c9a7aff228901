SELECT constructor_id, name,
       count(*) FILTER (regexp_full_match(position_text, '[0-9]+')) / count(*) * 100 AS reliability_score
FROM results JOIN constructors USING (constructor_id)
GROUP BY ALL
ORDER BY reliability_score DESC, constructor_id
