-- The stop-reason keywords, with the category and priority of their rule.
SELECT priority, rule_category, unnest(keywords) AS keyword
FROM (VALUES
    (1, 'Low enrollment/recruitment', ['enroll', 'accrual', 'recruit']),
    (2, 'COVID-19/pandemic-related', ['covid', 'pandemic']),
    (3, 'Safety concern', ['safety', 'adverse', 'toxicity']),
    (4, 'Lack of efficacy', ['efficacy', 'futility']),
    (5, 'Funding issue', ['fund', 'financ']),
    (6, 'Business/sponsor decision', ['business', 'sponsor decision', 'strategic'])
) AS rules (priority, rule_category, keywords)
