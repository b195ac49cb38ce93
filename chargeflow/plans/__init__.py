"""Ready-made jobs over a data folder: each takes (spark, root) and returns a DataFrame.

`root` holds one parquet dataset per table (readings, consumption_facts,
tariff_rules, cap_rules, floor_rules, sectors).
"""
