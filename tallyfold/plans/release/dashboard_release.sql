-- uses: placed_facts
SELECT family, tier, base_code AS area_code,
    CASE WHEN tier = 'prefecture' THEN left(base_code, 2) END AS pref_code,
    sex_code, nationality_code, class_code, year,
    sum(amount)::BIGINT AS amount, sum(members)::BIGINT AS members
FROM placed_facts
WHERE tier <> 'municipal' OR base_code = '12231'
GROUP BY ALL
