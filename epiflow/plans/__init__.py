"""The batch runs: hourly collection, daily clean and upsert (from landed rows or raw
CSV files) and publishing curated records. Each returns its DataFrames and figures."""
