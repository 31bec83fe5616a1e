-- uses: raw_rows=collect_studies export_analysis_results
SELECT * FROM export_analysis_results
