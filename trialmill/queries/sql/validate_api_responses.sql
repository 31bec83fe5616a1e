-- uses: checked_responses
SELECT response_id, verdict, n_studies, next_page_token FROM checked_responses
