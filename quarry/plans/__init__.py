"""Jobs: each takes (spark, base_dir) where base_dir holds the service's Parquet tables,
and returns the result as a DataFrame. SQL that states a job's expected result
over the same tables sits beside it as a constant named for what it computes."""
