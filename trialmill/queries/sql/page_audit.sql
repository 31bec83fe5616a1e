SELECT pull_id, area, page_no, coalesce(len(studies), 0)::INT AS n_studies,
    sum(n_studies) OVER (PARTITION BY pull_id, area ORDER BY page_no)::BIGINT AS running_total,
    coalesce(next_page_token, '') <> '' AS has_next
FROM (SELECT DISTINCT ON (pull_id, area, page_no) * FROM study_pages)
