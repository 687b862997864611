SELECT date_trunc('month', billing_date)::DATE AS month, company, feetier_tier, billing_term_name,
    c.name AS company_name, count(*) AS placements, count(*) FILTER (falloff) AS falloffs,
    coalesce(sum(fee_amount) FILTER (falloff IS NOT TRUE), 0)::DECIMAL(28, 2) AS kept_fees
FROM placements_current
LEFT JOIN fee_tiers_source ON feetier_id = fee_tier
LEFT JOIN billing_terms_source ON billing_term_id = billing_term
LEFT JOIN companies_source c ON company_id = company
WHERE NOT is_deleted
GROUP BY ALL
