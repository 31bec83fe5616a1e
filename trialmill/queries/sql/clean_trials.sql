-- uses: raw_rows=snapshot cleaned_rows
SELECT * FROM cleaned_rows
