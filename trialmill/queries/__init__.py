"""Entry points for every plan, job, stream and model, taking a SparkSession and a data folder.

Each function reads its input tables from the folder and returns one DataFrame. Functions that run
a job or stream write to a new scratch folder and return the stored output; call the job directly
to choose the paths. The `sql` folder has equivalent DuckDB queries for most results.
"""
