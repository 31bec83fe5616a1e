-- uses: raw_rows=read_raw_csv cleaned_rows
SELECT * FROM cleaned_rows
