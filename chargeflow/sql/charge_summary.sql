SELECT
    count(1) AS n_rows,
    try_divide(CAST(sum(charge) AS DOUBLE), CAST(count(charge) AS DOUBLE)) AS avg_charge,
    CAST(sum(charge) AS DECIMAL(38,2)) AS sum_charge,
    min(charge) AS min_charge,
    max(charge) AS max_charge
FROM IDENTIFIER(:fact_table)
