CREATE TABLE IF NOT EXISTS IDENTIFIER(:fact_table) (
    id STRING NOT NULL,
    year INT,
    sector_id INT NOT NULL,
    stratum INT,
    consumption DECIMAL(18,2),
    rate DECIMAL(7,2) NOT NULL,
    charge DECIMAL(18,2) NOT NULL
) USING parquet LOCATION :fact_location
