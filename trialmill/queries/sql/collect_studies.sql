-- uses: stream_collect_studies
SELECT * EXCLUDE (response_id) FROM stream_collect_studies
