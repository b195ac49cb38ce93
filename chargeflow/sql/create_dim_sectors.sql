CREATE TABLE IF NOT EXISTS IDENTIFIER(:dim_table) (
    sector_id INT NOT NULL,
    sector_name STRING NOT NULL
) USING parquet LOCATION :dim_location
