"""SQL statements of rating results, written for DuckDB over the same tables.

They restate what the jobs compute in plain SQL, so tests can compare both.
Each assumes views named after the tables.
"""

# Typed rules, normalised sector keys and readings at cents, shared by the statements.
RULES_CTE = """
WITH tr AS (
    SELECT lower(trim(sector, ' \t ')) AS k,
           TRY_CAST(trim(stratum) AS INTEGER) AS s,
           TRY_CAST(replace(replace(replace(trim(rate_text), '"', ''), '%', ''), ',', '.') AS DECIMAL(7,2)) AS rate
    FROM tariff_rules),
cr AS (
    SELECT TRY_CAST(trim(year) AS INTEGER) AS y, lower(trim(sector, ' \t ')) AS k,
           TRY_CAST(replace(replace(replace(trim(cap_text), '"', ''), '.', ''), ',', '.') AS DECIMAL(18,2)) AS cap
    FROM cap_rules),
fr AS (
    SELECT TRY_CAST(trim(year) AS INTEGER) AS y,
           TRY_CAST(replace(replace(replace(trim(floor_text), '"', ''), '.', ''), ',', '.') AS DECIMAL(18,2)) AS fl
    FROM floor_rules),
sd AS (SELECT sector_id, sector_name, lower(trim(sector_name, ' \t ')) AS k FROM sectors),
rk AS (
    SELECT *, lower(trim(sector, ' \t ')) AS k,
           TRY_CAST(CAST(consumption AS VARCHAR) AS DECIMAL(18,2)) AS cons
    FROM readings),
r1 AS (
    SELECT rk.*, COALESCE(ts.rate, tw.rate) AS rate
    FROM rk
    LEFT JOIN tr ts ON ts.s IS NOT NULL AND ts.k = rk.k AND ts.s = rk.stratum
    LEFT JOIN tr tw ON tw.s IS NULL AND tw.k = rk.k),
r2 AS (SELECT r1.*, CAST(round(cons * rate * 0.01, 2) AS DECIMAL(18,2)) AS raw_charge FROM r1),
r3 AS (
    SELECT r2.*, cr.cap AS cap_amount,
           CASE WHEN raw_charge IS NOT NULL THEN least(raw_charge, coalesce(cr.cap, raw_charge)) END AS capped_charge
    FROM r2 LEFT JOIN cr ON cr.y = r2.year AND cr.k = r2.k),
r4 AS (
    SELECT r3.*, fr.fl AS floor_amount,
           CASE WHEN capped_charge IS NOT NULL THEN greatest(capped_charge, coalesce(fr.fl, capped_charge)) END AS charge
    FROM r3 LEFT JOIN fr ON fr.y = r3.year),
rated AS (SELECT r4.*, sd.sector_id FROM r4 LEFT JOIN sd ON sd.k = r4.k)
"""

RATED_READINGS_SQL = RULES_CTE + """
SELECT id, year, sector_id, stratum, cons AS consumption, rate, charge FROM rated
"""

JOIN_TARIFF_SQL = RULES_CTE + "SELECT file_name, line_no, id, sector, stratum, rate FROM rated"
JOIN_CAP_SQL = RULES_CTE + "SELECT file_name, line_no, year, sector, cap_amount FROM rated"
JOIN_FLOOR_SQL = RULES_CTE + "SELECT file_name, line_no, year, floor_amount FROM rated"
PERCENT_CHARGE_SQL = RULES_CTE + "SELECT file_name, line_no, cons AS consumption, rate, raw_charge FROM rated"
APPLY_CAP_SQL = RULES_CTE + "SELECT file_name, line_no, raw_charge, cap_amount, capped_charge FROM rated"
APPLY_FLOOR_SQL = RULES_CTE + "SELECT file_name, line_no, capped_charge, floor_amount, charge FROM rated"
ENCODE_SECTOR_SQL = RULES_CTE + "SELECT file_name, line_no, sector, sector_id FROM rated"

NORMALIZE_KEY_SQL = """
SELECT sector, lower(trim(sector, ' \t ')) AS sector_key, count(*) AS n_rows
FROM readings GROUP BY sector
"""

PARSE_LOCALE_MONEY_SQL = """
SELECT 'cap' AS source, year, sector,
       TRY_CAST(replace(replace(replace(trim(cap_text), '"', ''), '.', ''), ',', '.') AS DECIMAL(18,2)) AS amount
FROM cap_rules
UNION ALL
SELECT 'floor', year, NULL,
       TRY_CAST(replace(replace(replace(trim(floor_text), '"', ''), '.', ''), ',', '.') AS DECIMAL(18,2))
FROM floor_rules
"""

PARSE_LOCALE_PERCENT_SQL = """
SELECT trim(sector, ' \t ') AS sector, TRY_CAST(trim(stratum) AS INTEGER) AS stratum,
       TRY_CAST(replace(replace(replace(trim(rate_text), '"', ''), '%', ''), ',', '.') AS DECIMAL(7,2)) AS rate
FROM tariff_rules
"""

# Rounding to cents of a double as Spark does it: on the shortest decimal text.
COMPAT_SQL = """
WITH ct AS (
    SELECT lower(trim(sector, ' ')) AS k, TRY_CAST(trim(stratum) AS INTEGER) AS s,
           CAST(CAST(TRY_CAST(replace(replace(replace(trim(rate_text), '"', ''), '%', ''), ',', '.') AS DECIMAL(7,2)) AS FLOAT) AS DOUBLE) AS rate
    FROM tariff_rules),
cc AS (
    SELECT TRY_CAST(trim(year) AS INTEGER) AS y, sector,
           CAST(CAST(TRY_CAST(replace(replace(replace(trim(cap_text), '"', ''), '.', ''), ',', '.') AS DECIMAL(18,2)) AS FLOAT) AS DOUBLE) AS cap
    FROM cap_rules),
cf AS (
    SELECT TRY_CAST(trim(year) AS INTEGER) AS y,
           CAST(CAST(TRY_CAST(replace(replace(replace(trim(floor_text), '"', ''), '.', ''), ',', '.') AS DECIMAL(18,2)) AS FLOAT) AS DOUBLE) AS fl
    FROM floor_rules),
m AS (
    SELECT r.*, trim(r.sector, ' ') AS st, ct.rate
    FROM readings r LEFT JOIN ct
      ON lower(trim(r.sector, ' ')) = ct.k
     AND (CASE WHEN trim(r.sector, ' ') = 'Residencial' THEN r.stratum = ct.s ELSE TRUE END)),
b AS (
    SELECT m.*, cc.cap, cf.fl,
           CAST(round(CAST(CAST(m.consumption * m.rate / 100 AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS raw
    FROM m LEFT JOIN cc ON cc.y = m.year AND cc.sector = m.st
           LEFT JOIN cf ON cf.y = m.year),
c AS (
    SELECT b.*,
           CASE WHEN fl IS NULL THEN raw
                ELSE CASE WHEN (CASE WHEN cap IS NULL THEN raw WHEN raw >= cap THEN cap ELSE raw END) >= fl
                          THEN (CASE WHEN cap IS NULL THEN raw WHEN raw >= cap THEN cap ELSE raw END)
                          ELSE fl END END AS bounded
    FROM b)
SELECT c.id, c.year, s.sector_id, c.stratum, c.consumption, c.rate,
       CAST(round(CAST(CAST(bounded AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS charge
FROM c LEFT JOIN sectors s ON s.sector_name = c.st
"""

NUMBER_ROWS_SQL = """
SELECT file_name, line_no, id, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS row_no FROM readings
"""

ASSIGN_BATCHES_SQL = """
SELECT file_name, line_no, row_no, (row_no - 1) // 1000 AS batch_no
FROM (SELECT file_name, line_no, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS row_no FROM readings)
"""

FILTER_ROW_RANGE_SQL = """
SELECT * FROM (""" + NUMBER_ROWS_SQL + """) WHERE row_no > 1000 AND row_no <= 2000
"""

COUNT_ROWS_SQL = """
SELECT file_name, count(*) AS n_input, count(*) AS n_output FROM readings GROUP BY file_name
"""

BATCHED_CTE = RULES_CTE + """,
numbered AS (
    SELECT rated.*, (row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1) // 1000 AS batch_no FROM rated),
batches AS (
    SELECT file_name, batch_no, min(loaded_at) AS loaded_at, count(*) AS n_rows,
           CAST(coalesce(sum(charge), 0) AS DECIMAL(38,2)) AS sum_charge
    FROM numbered GROUP BY file_name, batch_no)
"""

BATCH_TOTALS_SQL = BATCHED_CTE + "SELECT file_name, batch_no, n_rows, sum_charge FROM batches"

RUNNING_BATCH_TOTALS_SQL = BATCHED_CTE + """
SELECT row_number() OVER w AS seq, file_name, batch_no, n_rows, sum_charge,
       sum(n_rows) OVER w AS cum_rows, CAST(sum(sum_charge) OVER w AS DECIMAL(38,2)) AS cum_charge
FROM batches
WINDOW w AS (ORDER BY loaded_at, file_name, batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_FILE_TOTALS_SQL = RULES_CTE + """,
files AS (
    SELECT file_name, min(loaded_at) AS loaded_at, count(*) AS n_rows,
           CAST(coalesce(sum(charge), 0) AS DECIMAL(38,2)) AS sum_charge
    FROM rated GROUP BY file_name)
SELECT row_number() OVER w AS seq, file_name, loaded_at, n_rows, sum_charge,
       sum(n_rows) OVER w AS cum_rows, CAST(sum(sum_charge) OVER w AS DECIMAL(38,2)) AS cum_charge
FROM files
WINDOW w AS (ORDER BY loaded_at, file_name ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CHARGE_SUMMARY_SQL = RULES_CTE + """
SELECT count(*) AS n_rows, CAST(sum(charge) AS DOUBLE) / count(charge) AS avg_charge,
       CAST(sum(charge) AS DECIMAL(38,2)) AS sum_charge, min(charge) AS min_charge, max(charge) AS max_charge
FROM rated
"""

CHARGE_SUMMARY_BY_SECTOR_SQL = RULES_CTE + """
SELECT r.sector_id, s.sector_name, count(*) AS n_rows, count(charge) AS n_charged,
       CAST(sum(charge) AS DECIMAL(38,2)) AS sum_charge, CAST(sum(charge) AS DOUBLE) / count(charge) AS avg_charge,
       min(charge) AS min_charge, max(charge) AS max_charge
FROM rated r LEFT JOIN sectors s ON s.sector_id = r.sector_id
GROUP BY r.sector_id, s.sector_name
"""

CHARGE_SUMMARY_BY_YEAR_SQL = RULES_CTE + """
SELECT year, count(*) AS n_rows, count(charge) AS n_charged,
       CAST(sum(charge) AS DECIMAL(38,2)) AS sum_charge, CAST(sum(charge) AS DOUBLE) / count(charge) AS avg_charge,
       min(charge) AS min_charge, max(charge) AS max_charge
FROM rated GROUP BY year
"""

CHARGE_BY_YEAR_SECTOR_SQL = RULES_CTE + """
SELECT CASE grouping(year, sector_id) WHEN 0 THEN 'year_sector' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       year, sector_id, count(*) AS n_rows, CAST(coalesce(sum(charge), 0) AS DECIMAL(38,2)) AS sum_charge
FROM rated GROUP BY ROLLUP (year, sector_id)
"""

CHARGE_BY_STRATUM_SQL = RULES_CTE + """
SELECT stratum, count(*) AS n_rows, count(charge) AS n_charged,
       count(*) FILTER (WHERE charge = floor_amount AND raw_charge < floor_amount) AS n_at_floor,
       CAST(coalesce(sum(charge), 0) AS DECIMAL(38,2)) AS sum_charge,
       CAST(sum(charge) AS DOUBLE) / nullif(count(charge), 0) AS avg_charge
FROM rated WHERE sector_id = 6 GROUP BY stratum
"""

CAP_FLOOR_IMPACT_SQL = RULES_CTE + """
SELECT year, sector_id, count(*) AS n_rows,
       count(*) FILTER (WHERE raw_charge > cap_amount) AS n_capped,
       count(*) FILTER (WHERE capped_charge < floor_amount) AS n_floored,
       count(*) FILTER (WHERE raw_charge > cap_amount AND floor_amount IS NULL) AS n_capped_no_floor,
       CAST(coalesce(sum(raw_charge - cap_amount) FILTER (WHERE raw_charge > cap_amount), 0) AS DECIMAL(38,2)) AS cap_removed,
       CAST(coalesce(sum(floor_amount - capped_charge) FILTER (WHERE capped_charge < floor_amount), 0) AS DECIMAL(38,2)) AS floor_added
FROM rated WHERE raw_charge IS NOT NULL GROUP BY year, sector_id
"""

RULE_COVERAGE_SQL = RULES_CTE + """
SELECT g.year, g.sector_id, g.n_rows,
       EXISTS (SELECT 1 FROM tr WHERE tr.k = sd.k) AS has_tariff,
       EXISTS (SELECT 1 FROM cr WHERE cr.y = g.year AND cr.k = sd.k) AS has_cap,
       EXISTS (SELECT 1 FROM fr WHERE fr.y = g.year) AS has_floor
FROM (SELECT year, sector_id, count(*) AS n_rows FROM rated
      WHERE year IS NOT NULL AND sector_id IS NOT NULL GROUP BY year, sector_id) g
JOIN sd ON sd.sector_id = g.sector_id
"""

UNMATCHED_READINGS_SQL = RULES_CTE + """
SELECT k AS sector_key, stratum, count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM rated WHERE rate IS NULL GROUP BY k, stratum
"""

CHECK_PRIMARY_KEY_SQL = """
WITH c AS (SELECT id, count(*) AS n_copies FROM readings WHERE id IS NOT NULL GROUP BY id)
SELECT r.file_name, r.line_no, r.id, 'repeated' AS reason, c.n_copies
FROM readings r JOIN c USING (id) WHERE c.n_copies > 1
UNION ALL
SELECT r.file_name, r.line_no, r.id, 'already_loaded', c.n_copies
FROM readings r JOIN c USING (id) WHERE r.id IN (SELECT id FROM consumption_facts)
"""

CHECK_NOT_NULL_SQL = RULES_CTE + """
SELECT file_name, line_no, 'id' AS column_name FROM rated WHERE id IS NULL
UNION ALL SELECT file_name, line_no, 'sector_id' FROM rated WHERE sector_id IS NULL
UNION ALL SELECT file_name, line_no, 'rate' FROM rated WHERE rate IS NULL
UNION ALL SELECT file_name, line_no, 'charge' FROM rated WHERE charge IS NULL
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT id, sector_id FROM consumption_facts
WHERE sector_id IS NOT NULL AND sector_id NOT IN (SELECT sector_id FROM sectors)
"""

CHECK_COLUMN_TYPES_SQL = """
SELECT file_name, line_no, 'id_too_long' AS violation, CAST(length(id) AS INTEGER) AS length
FROM readings WHERE length(id) > 255
UNION ALL
SELECT file_name, line_no, 'consumption_out_of_range', NULL
FROM readings WHERE abs(consumption) >= 1e16
"""

CLASSIFIED_CTE = RULES_CTE + """,
reasoned AS (
    SELECT rated.*,
           CASE WHEN id IS NULL THEN 'missing_id'
                WHEN length(id) > 255 THEN 'id_too_long'
                WHEN sector_id IS NULL THEN 'unknown_sector'
                WHEN rate IS NULL THEN 'no_tariff'
                WHEN charge IS NULL THEN 'missing_charge' END AS row_reason
    FROM rated),
ranked AS (
    SELECT reasoned.*,
           CASE WHEN row_reason IS NULL
                THEN row_number() OVER (PARTITION BY id, row_reason IS NULL ORDER BY loaded_at, file_name, line_no) END AS arrival,
           CASE WHEN row_reason IS NULL
                THEN row_number() OVER (PARTITION BY id, row_reason IS NULL ORDER BY loaded_at DESC, file_name DESC, line_no DESC) END AS recency
    FROM reasoned),
classified AS (
    SELECT ranked.*, CASE WHEN row_reason IS NOT NULL THEN row_reason WHEN arrival > 1 THEN 'duplicate_id' END AS reason
    FROM ranked)
"""

VALIDATE_READINGS_SQL = CLASSIFIED_CTE + """
SELECT file_name, line_no, id, reason FROM classified WHERE reason IS NOT NULL
"""

QUARANTINE_BY_FILE_SQL = CLASSIFIED_CTE + """
SELECT file_name, reason, count(*) AS n_rows FROM classified WHERE reason IS NOT NULL GROUP BY file_name, reason
"""

ACCEPTED_FACTS_SQL = CLASSIFIED_CTE + """
SELECT id, year, sector_id, stratum, cons AS consumption, rate, charge FROM classified WHERE reason IS NULL
"""

TOP_CHARGES_PER_YEAR_SQL = CLASSIFIED_CTE + """
SELECT year, CAST(rank AS INTEGER) AS rank, id, sector_id, charge FROM (
    SELECT year, id, sector_id, charge, row_number() OVER (PARTITION BY year ORDER BY charge DESC, id) AS rank
    FROM classified WHERE reason IS NULL)
WHERE rank <= 10
"""

LATEST_VALID_CTE = CLASSIFIED_CTE + """,
latest AS (
    SELECT id, year, sector_id, stratum, CAST(cons AS DOUBLE) AS consumption, CAST(rate AS DOUBLE) AS rate,
           CAST(charge AS DOUBLE) AS charge, charge AS exact_charge
    FROM classified WHERE row_reason IS NULL AND recency = 1),
merged AS (
    SELECT f.* FROM consumption_facts f WHERE f.id NOT IN (SELECT id FROM latest)
    UNION ALL
    SELECT id, year, sector_id, stratum, consumption, rate, charge FROM latest)
"""

UPSERT_FACTS_SQL = LATEST_VALID_CTE + "SELECT * FROM merged"

FACTS_SUMMARY_AFTER_UPSERT_SQL = LATEST_VALID_CTE + """
SELECT sector_id, count(*) AS n_rows, sum(charge) AS sum_charge, min(charge) AS min_charge, max(charge) AS max_charge
FROM merged GROUP BY sector_id
"""

RECONCILE_SQL = LATEST_VALID_CTE + """
SELECT f.id, f.charge AS old_charge, l.exact_charge AS new_charge, CAST(l.exact_charge AS DOUBLE) - f.charge AS diff,
       CASE WHEN abs(CAST(l.exact_charge AS DOUBLE) - f.charge) < 0.005 THEN 'same' ELSE 'changed' END AS status
FROM consumption_facts f JOIN latest l USING (id)
"""

APPEND_FACTS_CHECKED_SQL = CLASSIFIED_CTE + """
SELECT * FROM consumption_facts
UNION ALL
SELECT id, year, sector_id, stratum, CAST(cons AS DOUBLE), CAST(rate AS DOUBLE), CAST(charge AS DOUBLE)
FROM classified WHERE reason IS NULL AND id NOT IN (SELECT id FROM consumption_facts)
"""

QUERY_REPORT_SQL = CLASSIFIED_CTE + """,
s AS (SELECT count(*) AS n, CAST(sum(charge) AS DOUBLE) / count(charge) AS a, CAST(sum(charge) AS DOUBLE) AS t,
             CAST(min(charge) AS DOUBLE) AS lo, CAST(max(charge) AS DOUBLE) AS hi
      FROM classified WHERE reason IS NULL)
SELECT 'n_rows' AS label, CAST(n AS DOUBLE) AS value FROM s
UNION ALL SELECT 'avg_charge', a FROM s
UNION ALL SELECT 'sum_charge', t FROM s
UNION ALL SELECT 'min_charge', lo FROM s
UNION ALL SELECT 'max_charge', hi FROM s
"""

RERATE_LOADED_FACTS_SQL = RULES_CTE.replace("FROM readings", "FROM (SELECT f.*, s.sector_name AS sector FROM consumption_facts f LEFT JOIN sectors s USING (sector_id)) readings").replace("SELECT *, lower", "SELECT * EXCLUDE (charge, rate), charge AS old_charge, lower") + """
SELECT id, CAST(old_charge AS DOUBLE) AS old_charge, rate AS new_rate, charge AS new_charge FROM rated
"""

LATEST_READING_PER_ID_SQL = """
SELECT id, year, sector, stratum, consumption, file_name, line_no, loaded_at, n_versions FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, file_name DESC, line_no DESC) AS rn,
           count(*) OVER (PARTITION BY id) AS n_versions
    FROM readings WHERE id IS NOT NULL)
WHERE rn = 1
"""

DUPLICATE_ROWS_REPORT_SQL = """
SELECT file_name, line_no, any_value(id) AS id, count(*) AS n_copies FROM readings
GROUP BY file_name, line_no HAVING count(*) > 1
"""

CONFLICTING_READINGS_SQL = """
SELECT id, count(*) AS n_rows,
       count(DISTINCT (year, sector, stratum, consumption)) AS n_versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       min(consumption) AS min_consumption, max(consumption) AS max_consumption
FROM readings WHERE id IS NOT NULL GROUP BY id
HAVING count(DISTINCT (year, sector, stratum, consumption)) >= 2
"""

LATE_READINGS_SQL = """
SELECT file_name, line_no, id, year, loaded_at,
       CAST(year(loaded_at AT TIME ZONE 'UTC') - year AS INTEGER) AS years_late
FROM readings WHERE year IS NOT NULL AND year(loaded_at AT TIME ZONE 'UTC') - year >= 2
"""

FILE_ARRIVAL_REPORT_SQL = """
SELECT file_name, min(loaded_at) AS loaded_at, count(*) AS n_rows, min(line_no) AS min_line, max(line_no) AS max_line,
       max(line_no) - min(line_no) + 1 - count(DISTINCT line_no) AS n_gaps,
       min(year) AS min_year, max(year) AS max_year,
       count(*) FILTER (WHERE year IS NOT NULL AND year(loaded_at AT TIME ZONE 'UTC') - year >= 2) AS n_late
FROM readings GROUP BY file_name
"""

FILE_QUALITY_PROFILE_SQL = RULES_CTE + """,
rep AS (SELECT id FROM readings WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
SELECT file_name, count(*) AS n_rows,
       count(*) FILTER (WHERE id IS NULL) AS n_null_id,
       count(*) FILTER (WHERE length(id) > 255) AS n_long_id,
       count(*) FILTER (WHERE sector_id IS NULL) AS n_unknown_sector,
       count(*) FILTER (WHERE rate IS NULL) AS n_no_tariff,
       count(*) FILTER (WHERE consumption IS NULL) AS n_null_consumption,
       count(*) FILTER (WHERE consumption <= 0) AS n_nonpositive,
       count(*) FILTER (WHERE id IN (SELECT id FROM rep)) AS n_repeated_id
FROM rated GROUP BY file_name
"""

RENAME_COLUMNS_SQL = """
SELECT id AS "ID", year AS "YEAR", sector_id AS "SECTOR_ID", stratum AS "STRATUM", consumption AS "CONSUMPTION",
       rate AS "RATE", charge AS "CALCULATED_RATE" FROM consumption_facts
"""

LOAD_RULE_TABLES_SQL = """
SELECT 'tariff' AS kind, trim(sector, ' \\t\\u00a0') AS sector, TRY_CAST(trim(stratum) AS INTEGER) AS stratum,
       CAST(NULL AS INTEGER) AS year,
       CAST(TRY_CAST(replace(replace(replace(trim(rate_text), '"', ''), '%', ''), ',', '.') AS DECIMAL(7,2)) AS DECIMAL(18,2)) AS value
FROM tariff_rules
UNION ALL
SELECT 'cap', trim(sector, ' \\t\\u00a0'), NULL, TRY_CAST(trim(year) AS INTEGER),
       TRY_CAST(replace(replace(replace(trim(cap_text), '"', ''), '.', ''), ',', '.') AS DECIMAL(18,2))
FROM cap_rules
UNION ALL
SELECT 'floor', NULL, NULL, TRY_CAST(trim(year) AS INTEGER),
       TRY_CAST(replace(replace(replace(trim(floor_text), '"', ''), '.', ''), ',', '.') AS DECIMAL(18,2))
FROM floor_rules
"""
