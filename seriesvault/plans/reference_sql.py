"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a complete query over the input tables registered as views
under their own names (``datasets``, ``observations``, ...). The tests run
them with DuckDB and compare with the Spark jobs. They are written for
clarity, not speed: windows over whole tables, no skew handling.
"""

# Complete runs, their staged rows (NaN as NULL), and each run's value per cell:
# the row with the greatest (batch_id, line_no), the earliest delivery among copies.
_STAGED = """
runs AS (SELECT run_id, prefix, kind, started_at FROM load_runs WHERE status = 'complete'),
staged AS (
  SELECT o.run_id, o.batch_id, o.line_no, o.series, o.date,
         CASE WHEN isnan(o.data) THEN NULL ELSE o.data END AS data, r.started_at,
         -epoch_us(o.retrieved_at) AS earliness
  FROM observations o JOIN runs r USING (run_id)),
vint AS (
  SELECT run_id, started_at, series, date, data FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, series, date
                                 ORDER BY batch_id DESC, line_no DESC, earliness DESC) AS rn
    FROM staged) WHERE rn = 1),
pairs AS (
  SELECT *, lag(run_id) OVER w AS prev_run_id, lag(data) OVER w AS prev_data
  FROM vint WINDOW w AS (PARTITION BY series, date ORDER BY started_at, run_id))
"""

# The four code dimensions built fresh from the code lists.
_DIMS = """
reg AS (SELECT prefix, prefix_desc, prefix_long FROM datasets),
sc AS (SELECT DISTINCT prefix, seasonal_code FROM seasonal_codes WHERE prefix IN (SELECT prefix FROM reg)),
mc AS (SELECT DISTINCT prefix, measure_code FROM measure_codes WHERE prefix IN (SELECT prefix FROM reg)),
kc AS (SELECT DISTINCT prefix, sector_code, sector_code AS part FROM sector_codes
       WHERE prefix IN (SELECT prefix FROM reg)
       UNION ALL
       SELECT prefix, 'none', '' FROM reg WHERE prefix NOT IN (SELECT prefix FROM sector_codes)),
ac AS (SELECT DISTINCT prefix, area_code FROM area_codes WHERE prefix IN (SELECT prefix FROM reg)),
dim_series AS (
  SELECT row_number() OVER (ORDER BY series_code) AS series_id, * FROM (
    SELECT sc.prefix || seasonal_code || area_code || part || measure_code AS series_code,
           sc.prefix, seasonal_code, area_code, sector_code, measure_code
    FROM sc JOIN mc USING (prefix) JOIN kc USING (prefix) JOIN ac USING (prefix))),
dim_area AS (
  SELECT row_number() OVER (ORDER BY prefix, area_code, area_text) AS area_id, prefix, area_code
  FROM (SELECT DISTINCT prefix, area_code, area_text FROM area_codes)),
dim_measure AS (
  SELECT row_number() OVER (ORDER BY prefix, measure_code, measure_text NULLS FIRST) AS measure_id,
         prefix, measure_code
  FROM (SELECT DISTINCT prefix, measure_code, measure_text FROM measure_codes)),
dim_sector AS (
  SELECT row_number() OVER (ORDER BY prefix, sector_code, sector_text NULLS FIRST) AS sector_id,
         prefix, sector_code
  FROM (SELECT DISTINCT prefix, sector_code, sector_text FROM sector_codes
        UNION ALL
        SELECT prefix, 'none', 'default no sector' FROM reg
        WHERE prefix NOT IN (SELECT prefix FROM sector_codes))),
keymap AS (
  SELECT s.series_code, s.series_id, a.area_id, k.sector_id, m.measure_id
  FROM dim_series s
  LEFT JOIN (SELECT prefix, area_code, max(area_id) AS area_id FROM dim_area GROUP BY ALL) a
    USING (prefix, area_code)
  LEFT JOIN (SELECT prefix, measure_code, max(measure_id) AS measure_id FROM dim_measure GROUP BY ALL) m
    USING (prefix, measure_code)
  LEFT JOIN (SELECT prefix, sector_code, max(sector_id) AS sector_id FROM dim_sector GROUP BY ALL) k
    USING (prefix, sector_code))
"""

_FACT = """
dim_date AS (
  SELECT row_number() OVER (ORDER BY first_at, first_run, date) AS date_id, date AS date_full
  FROM (SELECT date, started_at AS first_at, run_id AS first_run FROM (
          SELECT date, started_at, run_id,
                 row_number() OVER (PARTITION BY date ORDER BY started_at, run_id) AS rn
          FROM staged) WHERE rn = 1)),
cell AS (
  SELECT series, date,
         arg_max_null(data, (started_at, run_id)) AS data,
         min(started_at) AS first_at,
         min_by(run_id, (started_at, run_id)) AS first_run
  FROM vint GROUP BY series, date),
fact AS (
  SELECT row_number() OVER (ORDER BY c.first_at, c.first_run, c.series, c.date) AS fact_id,
         c.series, c.data, c.date, k.series_id, k.area_id, k.sector_id, k.measure_id,
         d.date_id, c.first_at AS retrieval_date
  FROM cell c LEFT JOIN keymap k ON c.series = k.series_code
  LEFT JOIN dim_date d ON c.date = d.date_full)
"""

LOAD_HISTORY_SQL = f"""
WITH {_STAGED}, {_DIMS}, {_FACT}
SELECT * FROM fact
"""

REVISION_ARCHIVE_SQL = f"""
WITH {_STAGED}, {_DIMS}, {_FACT}
SELECT row_number() OVER (ORDER BY p.started_at, p.run_id, p.series, p.date) AS archive_id,
       p.series, p.prev_data AS data, p.date, f.series_id, f.area_id, f.sector_id,
       f.measure_id, f.date_id, f.retrieval_date, p.started_at AS archivedate
FROM pairs p JOIN fact f USING (series, date)
WHERE p.prev_data IS NOT NULL AND p.data IS NOT NULL AND p.prev_data <> p.data
"""

REVISION_LOG_SQL = f"""
WITH {_STAGED}
SELECT series, date, run_id, prev_run_id, prev_data AS old_data, data AS new_data,
       data - prev_data AS change, started_at AS revised_at
FROM pairs
WHERE prev_run_id IS NOT NULL AND data IS DISTINCT FROM prev_data
"""

VINTAGE_VALUES_SQL = f"""
WITH {_STAGED}
SELECT run_id, started_at, series, date, data FROM vint
"""

COLLAPSE_STAGING_SQL = f"""
WITH {_STAGED}
SELECT series, date, arg_max_null(data, (started_at, run_id, batch_id, line_no, earliness)) AS data
FROM staged GROUP BY series, date
"""

BUILD_DIMENSIONS_SQL = f"""
WITH {_DIMS},
sl AS (SELECT prefix, seasonal_code, arg_min(seasonal_text, (seasonal_text IS NOT NULL, seasonal_text)) AS seasonal_desc
       FROM seasonal_codes GROUP BY ALL),
ml AS (SELECT prefix, measure_code, arg_min(measure_text, (measure_text IS NOT NULL, measure_text)) AS measure_text
       FROM measure_codes GROUP BY ALL),
kl AS (SELECT prefix, sector_code, arg_min(sector_text, (sector_text IS NOT NULL, sector_text)) AS sector_text
       FROM sector_codes GROUP BY ALL
       UNION ALL
       SELECT prefix, 'none', 'default no sector' FROM reg
       WHERE prefix NOT IN (SELECT prefix FROM sector_codes))
SELECT s.series_id, s.series_code, s.prefix, r.prefix_long, r.prefix_desc, s.seasonal_code,
       sl.seasonal_desc, s.area_code, s.sector_code, kl.sector_text, s.measure_code, ml.measure_text
FROM dim_series s JOIN reg r USING (prefix)
LEFT JOIN sl USING (prefix, seasonal_code)
LEFT JOIN ml USING (prefix, measure_code)
LEFT JOIN kl USING (prefix, sector_code)
"""

SERIES_UNIVERSE_SQL = f"""
WITH {_DIMS},
rs AS (SELECT *, dense_rank() OVER (PARTITION BY prefix ORDER BY seasonal_code) - 1 AS s FROM sc),
rm AS (SELECT *, dense_rank() OVER (PARTITION BY prefix ORDER BY measure_code) - 1 AS m,
              count(*) OVER (PARTITION BY prefix) AS nm FROM mc),
rk AS (SELECT *, dense_rank() OVER (PARTITION BY prefix ORDER BY part) - 1 AS k,
              count(*) OVER (PARTITION BY prefix) AS nk FROM kc),
ra AS (SELECT *, dense_rank() OVER (PARTITION BY prefix ORDER BY area_code) - 1 AS a,
              count(*) OVER (PARTITION BY prefix) AS na FROM ac)
SELECT rs.prefix, rs.prefix || seasonal_code || area_code || part || measure_code AS series_code,
       (((s * nm + m) * nk + k) * na + a)::BIGINT AS ordinal, seasonal_code, area_code,
       CASE WHEN part = '' THEN NULL ELSE sector_code END AS sector_code, measure_code
FROM rs JOIN rm USING (prefix) JOIN rk USING (prefix) JOIN ra USING (prefix)
"""

DIM_AREA_BUILD_SQL = """
SELECT row_number() OVER (ORDER BY prefix, area_code, area_text) AS area_id,
       area_type_code, area_code, area_text, state, state_id, area_fips_id, prefix
FROM (SELECT *, row_number() OVER (
               PARTITION BY prefix, area_code, area_text
               ORDER BY area_type_code NULLS FIRST, state NULLS FIRST, state_id NULLS FIRST,
                        area_fips_id NULLS FIRST) AS rn
      FROM area_codes)
WHERE rn = 1
"""

DATE_DIMENSION_SQL = f"""
WITH {_STAGED},
firsts AS (SELECT date, min((started_at, run_id)) AS f FROM staged GROUP BY date)
SELECT row_number() OVER (ORDER BY f, date) AS date_id, date AS date_full,
       year(date)::INT AS year, month(date)::INT AS month, monthname(date) AS month_name
FROM firsts
"""

FIRST_VS_LATEST_SQL = f"""
WITH {_STAGED},
chg AS (SELECT *, prev_run_id IS NOT NULL AND data IS DISTINCT FROM prev_data AS changed FROM pairs)
SELECT series, date,
       arg_min_null(data, (started_at, run_id)) AS first_data, min(started_at) AS first_at,
       arg_max_null(data, (started_at, run_id)) AS latest_data, max(started_at) AS latest_at,
       count(*) AS runs, count(*) FILTER (WHERE changed) AS changes,
       max(started_at) FILTER (WHERE changed) AS last_change_at,
       arg_max_null(data, (started_at, run_id)) - arg_min_null(data, (started_at, run_id)) AS total_change
FROM chg GROUP BY series, date
"""

VINTAGE_SUMMARY_SQL = f"""
WITH {_STAGED},
per_run AS (
  SELECT run_id, count(*) AS cells, count(*) FILTER (WHERE prev_run_id IS NULL) AS new_cells,
         count(*) FILTER (WHERE prev_run_id IS NOT NULL AND data IS DISTINCT FROM prev_data) AS changed_cells,
         count(*) FILTER (WHERE data IS NULL) AS missing
  FROM pairs GROUP BY run_id),
staged_rows AS (SELECT run_id, count(*) AS rows FROM staged GROUP BY run_id)
SELECT r.run_id, r.prefix, r.kind, r.started_at, s.rows, p.cells, p.new_cells, p.changed_cells,
       p.cells - p.new_cells - p.changed_cells AS unchanged_cells, p.missing
FROM runs r JOIN staged_rows s USING (run_id) JOIN per_run p USING (run_id)
"""

NULL_TRANSITIONS_SQL = f"""
WITH {_STAGED}
SELECT series, date, run_id, prev_run_id,
       CASE WHEN data IS NULL THEN 'to_null' ELSE 'from_null' END AS kind,
       prev_data AS old_data, data AS new_data, started_at AS revised_at
FROM pairs
WHERE prev_run_id IS NOT NULL AND (data IS NULL) <> (prev_data IS NULL)
"""

# ---- Code lists -----------------------------------------------------------

REGISTRY_SCAN_SQL = "SELECT prefix, prefix_desc, prefix_long FROM datasets"

CODE_LIST_SCAN_SQL = """
SELECT 'seasonal' AS list, prefix, seasonal_code AS code, seasonal_text AS label FROM seasonal_codes
UNION ALL SELECT 'measure', prefix, measure_code, measure_text FROM measure_codes
UNION ALL SELECT 'sector', prefix, sector_code, sector_text FROM sector_codes
UNION ALL SELECT 'area', prefix, area_code, area_text FROM area_codes
"""

DIM_MEASURE_BUILD_SQL = """
SELECT row_number() OVER (ORDER BY prefix, measure_code, measure_text NULLS FIRST) AS measure_id,
       measure_code, measure_text, prefix
FROM (SELECT DISTINCT measure_code, measure_text, prefix FROM measure_codes)
"""

DIM_SECTOR_BUILD_SQL = """
SELECT row_number() OVER (ORDER BY prefix, sector_code, sector_text NULLS FIRST) AS sector_id,
       sector_code, sector_text, prefix
FROM (SELECT DISTINCT sector_code, sector_text, prefix FROM sector_codes
      UNION ALL
      SELECT 'none', 'default no sector', prefix FROM datasets
      WHERE prefix NOT IN (SELECT prefix FROM sector_codes))
"""

RELABELLED_CODES_SQL = """
WITH c AS (SELECT DISTINCT * FROM (
    SELECT 'measure' AS list, prefix, measure_code AS code, measure_text AS label FROM measure_codes
    UNION ALL SELECT 'sector', prefix, sector_code, sector_text FROM sector_codes
    UNION ALL SELECT 'area', prefix, area_code, area_text FROM area_codes))
SELECT list, prefix, code, count(*)::INT AS n_labels,
       list_sort(list(label), 'ASC', 'NULLS FIRST') AS labels
FROM c GROUP BY ALL HAVING count(*) > 1
"""

REQUEST_PLAN_SQL = f"""
WITH {_DIMS}
SELECT r.prefix, coalesce(n, 0)::BIGINT AS series_count,
       ceil(coalesce(n, 0) / 50)::BIGINT AS requests,
       (ceil(coalesce(n, 0) / 50) * 5)::BIGINT AS min_seconds
FROM reg r LEFT JOIN (SELECT prefix, count(*) AS n FROM dim_series GROUP BY prefix) USING (prefix)
"""

UNKNOWN_SERIES_SQL = f"""
WITH {_DIMS}
SELECT series, count(*) AS rows, count(DISTINCT run_id) AS runs, min(date) AS first_date,
       max(date) AS last_date
FROM observations WHERE series NOT IN (SELECT series_code FROM dim_series)
GROUP BY series
"""

# ---- Responses ------------------------------------------------------------

_FAILED = "(error IS NOT NULL OR payload IS NULL OR NOT json_valid(payload))"

DECODE_RESPONSES_SQL = """
WITH good AS (
  SELECT run_id, batch_id, payload FROM responses
  WHERE error IS NULL AND payload IS NOT NULL AND json_valid(payload)),
pts AS (
  SELECT run_id, batch_id, flatten(list_transform(
      from_json(payload, '{"series":[{"id":"VARCHAR","points":[{"year":"INTEGER","month":"INTEGER","value":"VARCHAR","note":"VARCHAR"}]}]}').series,
      lambda s: list_transform(s.points, lambda p: {'series': s.id, 'year': p.year,
                                                    'month': p.month, 'value': trim(p.value),
                                                    'note': p.note}))) AS l
  FROM good),
idx AS (SELECT run_id, batch_id, l, unnest(range(len(l))) AS i FROM pts)
SELECT run_id, batch_id, i::INT AS position, l[i + 1].series AS series,
       make_timestamp(l[i + 1].year, l[i + 1].month, 1, 0, 0, 0) AS date,
       CASE WHEN regexp_full_match(l[i + 1].value, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            THEN l[i + 1].value::DOUBLE END AS data,
       l[i + 1].note AS footnote
FROM idx
"""

DEAD_LETTERS_SQL = f"""
SELECT prefix, run_id, batch_id, unnest(series) AS series, start_year, end_year,
       CASE WHEN error IS NOT NULL THEN 'error' ELSE 'malformed' END AS reason,
       replace(error, 'zz-demo-key-0000-not-real-7c41', '***') AS error
FROM responses WHERE {_FAILED}
"""

# ---- Quality --------------------------------------------------------------

DUPLICATE_DELIVERIES_SQL = """
SELECT run_id, batch_id, line_no, any_value(series) AS series, any_value(date) AS date,
       count(*) AS copies, min(retrieved_at) AS first_retrieved_at,
       max(retrieved_at) AS last_retrieved_at,
       ((epoch_us(max(retrieved_at)) - epoch_us(min(retrieved_at))) // 1000000)::BIGINT AS delay_seconds
FROM observations GROUP BY run_id, batch_id, line_no HAVING count(*) > 1
"""

LATE_ROWS_SQL = """
SELECT o.run_id, o.batch_id, o.line_no, o.series, o.date, o.retrieved_at, r.finished_at,
       ((epoch_us(o.retrieved_at) - epoch_us(r.finished_at)) // 1000000)::BIGINT AS delay_seconds
FROM observations o JOIN load_runs r USING (run_id)
WHERE r.finished_at IS NOT NULL AND o.retrieved_at > r.finished_at
"""

RUN_HEALTH_SQL = f"""
WITH o AS (SELECT run_id, count(*) AS obs_rows, count(DISTINCT batch_id) AS obs_batches,
                  count(*) FILTER (WHERE data IS NULL OR isnan(data)) AS missing_values
           FROM observations GROUP BY run_id),
r AS (SELECT run_id, count(*) AS resp_batches, count(*) FILTER (WHERE {_FAILED}) AS failed_batches
      FROM responses GROUP BY run_id)
SELECT l.run_id, l.prefix, l.kind, l.status, coalesce(obs_rows, 0) AS obs_rows,
       coalesce(obs_batches, 0) AS obs_batches, coalesce(resp_batches, 0) AS resp_batches,
       coalesce(failed_batches, 0) AS failed_batches, coalesce(missing_values, 0) AS missing_values
FROM load_runs l LEFT JOIN o USING (run_id) LEFT JOIN r USING (run_id)
"""

PUBLICATION_LAG_SQL = f"""
WITH {_STAGED}
SELECT prefix, date, first_published_at,
       floor((epoch_us(first_published_at) - epoch_us(date)) / 86400000000)::INT AS lag_days
FROM (SELECT substr(series, 1, 2) AS prefix, date, min(started_at) AS first_published_at
      FROM staged WHERE data IS NOT NULL GROUP BY 1, 2)
"""

AS_OF_SNAPSHOT_SQL = f"""
WITH {_STAGED}
SELECT series, date,
       arg_max_null(data, (started_at, run_id, batch_id, line_no, earliness)) AS data,
       arg_max_null(run_id, (started_at, run_id, batch_id, line_no, earliness)) AS run_id
FROM staged WHERE started_at <= TIMESTAMPTZ '2025-06-30 00:00:00+00'
GROUP BY series, date
"""

# ---- Fact analytics -------------------------------------------------------

MONTHLY_CHANGE_SQL = f"""
WITH {_STAGED}, {_DIMS}, {_FACT}
SELECT f.series, f.date, f.data, p.data AS prev_data, f.data - p.data AS change,
       CASE WHEN p.data <> 0 THEN 100.0 * (f.data - p.data) / p.data END AS pct_change
FROM fact f LEFT JOIN fact p ON p.series = f.series AND p.date = f.date - INTERVAL 1 MONTH
"""

YEARLY_CHANGE_SQL = f"""
WITH {_STAGED}, {_DIMS}, {_FACT}
SELECT f.series, f.date, f.data, p.data AS year_ago_data, f.data - p.data AS change,
       CASE WHEN p.data <> 0 THEN 100.0 * (f.data - p.data) / p.data END AS pct_change
FROM fact f LEFT JOIN fact p ON p.series = f.series AND p.date = f.date - INTERVAL 12 MONTH
"""

ANNUAL_AVERAGES_SQL = f"""
WITH {_STAGED}, {_DIMS}, {_FACT}
SELECT series, year(date)::INT AS year, count(data)::INT AS months,
       CASE WHEN count(data) = 12 THEN avg(data) END AS average
FROM fact GROUP BY ALL
"""

LATEST_VALUES_SQL = f"""
WITH {_STAGED}, {_DIMS}, {_FACT}
SELECT series, max(date) AS date, arg_max(data, date) AS data,
       arg_max(retrieval_date, date) AS retrieval_date
FROM fact WHERE data IS NOT NULL GROUP BY series
"""

SERIES_GAPS_SQL = f"""
WITH {_STAGED}, {_DIMS}, {_FACT},
spans AS (SELECT series, min(date) AS lo, max(date) AS hi FROM fact WHERE data IS NOT NULL GROUP BY series),
months AS (SELECT series, unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS date FROM spans)
SELECT m.series, m.date, CASE WHEN f.fact_id IS NULL THEN 'absent' ELSE 'null' END AS kind
FROM months m LEFT JOIN fact f ON f.series = m.series AND f.date = m.date
WHERE f.fact_id IS NULL OR f.data IS NULL
"""

MOVING_AVERAGE_3M_SQL = f"""
WITH {_STAGED}, {_DIMS}, {_FACT}
SELECT f.series, f.date, f.data,
       CASE WHEN f.data IS NOT NULL AND a.data IS NOT NULL AND b.data IS NOT NULL
            THEN (f.data + a.data + b.data) / 3 END AS avg_3m
FROM fact f
LEFT JOIN fact a ON a.series = f.series AND a.date = f.date - INTERVAL 1 MONTH
LEFT JOIN fact b ON b.series = f.series AND b.date = f.date - INTERVAL 2 MONTH
"""

# ---- Series coverage and extension ---------------------------------------

EXTEND_DIMENSIONS_SQL = f"""
WITH {_DIMS},
s AS (SELECT series_code, prefix, sector_code, measure_code FROM dim_series),
first_build AS (SELECT row_number() OVER (ORDER BY series_code) AS series_id, *
                FROM s WHERE prefix IN ('EH', 'UA')),
later AS (SELECT (SELECT count(*) FROM first_build) + row_number() OVER (ORDER BY series_code)
                 AS series_id, *
          FROM s WHERE prefix NOT IN ('EH', 'UA'))
SELECT series_id, series_code, prefix, sector_code, measure_code FROM first_build
UNION ALL
SELECT series_id, series_code, prefix, sector_code, measure_code FROM later
"""

_UNOBSERVED = """
unobserved AS (
  SELECT series_code, prefix, series_id FROM dim_series
  WHERE series_code NOT IN (SELECT series FROM staged WHERE data IS NOT NULL))
"""

UNOBSERVED_SERIES_SQL = f"""
WITH {_STAGED}, {_DIMS}, {_UNOBSERVED}
SELECT * FROM unobserved
"""

UNIVERSE_COVERAGE_SQL = f"""
WITH {_STAGED}, {_DIMS}, {_UNOBSERVED},
u AS (SELECT prefix, count(*) AS n FROM dim_series GROUP BY prefix),
m AS (SELECT prefix, count(*) AS n FROM unobserved GROUP BY prefix)
SELECT r.prefix, coalesce(u.n, 0) AS universe, coalesce(u.n, 0) - coalesce(m.n, 0) AS observed,
       CASE WHEN coalesce(u.n, 0) > 0 THEN (u.n - coalesce(m.n, 0)) / u.n END AS share
FROM reg r LEFT JOIN u USING (prefix) LEFT JOIN m USING (prefix)
"""

# ---- Revisions ------------------------------------------------------------

REVISED_BETWEEN_LOADS_SQL = """
WITH full_runs AS (
  SELECT run_id, prefix, started_at FROM load_runs
  WHERE status = 'complete' AND kind = 'full' AND run_id IN (SELECT run_id FROM observations)),
t2 AS (SELECT prefix, max(started_at) AS t2 FROM full_runs GROUP BY prefix),
t1 AS (SELECT f.prefix, max(f.started_at) AS t1 FROM full_runs f JOIN t2 USING (prefix)
       WHERE f.started_at < t2.t2 GROUP BY f.prefix),
picked AS (SELECT f.run_id, f.prefix,
                  CASE WHEN f.started_at = t2.t2 THEN 'new' ELSE 'old' END AS load
           FROM full_runs f JOIN t2 USING (prefix) JOIN t1 USING (prefix)
           WHERE f.started_at IN (t1.t1, t2.t2)),
rows AS (SELECT p.prefix, p.load, o.series, o.date,
                CASE WHEN isnan(o.data) THEN NULL ELSE o.data END AS data,
                (o.run_id, o.batch_id, o.line_no, -epoch_us(o.retrieved_at)) AS ord
         FROM observations o JOIN picked p USING (run_id)),
vals AS (SELECT prefix, series, date,
                arg_max_null(data, ord) FILTER (WHERE load = 'old') AS old_data,
                arg_max_null(data, ord) FILTER (WHERE load = 'new') AS new_data
         FROM rows GROUP BY ALL)
SELECT prefix, series, date, old_data, new_data, new_data - old_data AS change
FROM vals WHERE old_data IS NOT NULL AND new_data IS NOT NULL AND old_data <> new_data
"""

_LOG = """
log AS (SELECT series, date, run_id, prev_run_id, prev_data AS old_data, data AS new_data,
               data - prev_data AS change, started_at AS revised_at
        FROM pairs WHERE prev_run_id IS NOT NULL AND data IS DISTINCT FROM prev_data)
"""

REVISION_STATS_BY_MEASURE_SQL = f"""
WITH {_STAGED}, {_LOG}
SELECT substr(series, 1, 2) AS prefix, right(series, 2) AS measure_code, count(*) AS revisions,
       avg(abs(change)) AS mean_abs_change,
       avg(CASE WHEN old_data <> 0 THEN abs(change) / abs(old_data) END) AS mean_abs_rel_change
FROM log WHERE old_data IS NOT NULL AND new_data IS NOT NULL GROUP BY 1, 2
"""

REVISION_STATS_BY_AREA_SQL = f"""
WITH {_STAGED}, {_LOG},
cells AS (SELECT v.series, v.date, count(l.run_id) AS changes
          FROM (SELECT DISTINCT series, date FROM vint) v
          LEFT JOIN log l USING (series, date) GROUP BY 1, 2)
SELECT substr(series, 1, 2) AS prefix, substr(series, 4, 7) AS area_code, count(*) AS cells,
       count(*) FILTER (WHERE changes > 0) AS revised_cells,
       count(*) FILTER (WHERE changes > 0) / count(*) AS revised_share
FROM cells GROUP BY 1, 2
"""

# ---- Fact analytics by code parts -----------------------------------------

_EMPLOYEES = """
emp AS (SELECT * FROM fact WHERE series_id IS NOT NULL AND substr(series, 1, 2) = 'EH'
        AND right(series, 2) = '01' AND data IS NOT NULL AND substr(series, 4, 7) <> '0000000')
"""

SECTOR_TOTALS_SQL = f"""
WITH {_STAGED}, {_DIMS}, {_FACT}, {_EMPLOYEES}
SELECT substr(series, 11, 8) AS sector_code, date, sum(data) AS total, count(*) AS areas
FROM emp GROUP BY 1, 2
"""

TOP_GROWTH_AREAS_SQL = f"""
WITH {_STAGED}, {_DIMS}, {_FACT}, {_EMPLOYEES},
a AS (SELECT substr(series, 4, 7) AS area_code, date, data FROM emp
      WHERE substr(series, 11, 8) = '00000000'),
l AS (SELECT max(date) AS l FROM a),
g AS (SELECT c.area_code, c.date, c.data, p.data AS year_ago_data,
             100.0 * (c.data - p.data) / p.data AS pct_change
      FROM a c JOIN l ON c.date = l.l
      JOIN a p ON p.area_code = c.area_code AND p.date = l.l - INTERVAL 12 MONTH
      WHERE p.data <> 0)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY pct_change DESC, area_code)::INT AS rank, area_code, date,
         data, year_ago_data, pct_change FROM g)
WHERE rank <= 10
"""

IMPLIED_SEASONAL_FACTORS_SQL = f"""
WITH {_STAGED}, {_DIMS}, {_FACT},
w AS (SELECT series, date, data FROM fact WHERE substr(series, 1, 2) = 'WH' AND data IS NOT NULL)
SELECT u.series AS series_u, s.series AS series_s, u.date, u.data / s.data AS factor
FROM w u JOIN w s ON s.series = substr(u.series, 1, 2) || 'S' || substr(u.series, 4)
                 AND s.date = u.date
WHERE substr(u.series, 3, 1) = 'U' AND s.data <> 0
"""

SERIES_CATALOGUE_SQL = f"""
WITH {_STAGED}, {_DIMS}, {_FACT},
labels AS ({BUILD_DIMENSIONS_SQL.replace(f"WITH {_DIMS},", "WITH", 1)}),
cov AS (SELECT series, count(*) AS months, min(date) AS first_date, max(date) AS last_date
        FROM fact WHERE data IS NOT NULL GROUP BY series),
rev AS (SELECT series, count(*) AS revisions FROM pairs
        WHERE prev_data IS NOT NULL AND data IS NOT NULL AND prev_data <> data GROUP BY series)
SELECT l.series_id, l.series_code, l.prefix, l.sector_text, l.measure_text,
       coalesce(cov.months, 0) AS months, cov.first_date, cov.last_date,
       coalesce(rev.revisions, 0) AS revisions
FROM labels l LEFT JOIN cov ON cov.series = l.series_code LEFT JOIN rev ON rev.series = l.series_code
"""

# ---- Staging and quarantine -----------------------------------------------

YEAR_WINDOW_SQL = """
SELECT run_id, batch_id, line_no, series, date,
       CASE WHEN isnan(data) THEN NULL ELSE data END AS data, footnote, retrieved_at
FROM observations WHERE year(date) BETWEEN 2014 AND 2024
"""

LOAD_STAGING_SQL = """
WITH cand AS (SELECT run_id, started_at FROM load_runs
              WHERE prefix = 'EH' AND kind = 'full' AND status = 'complete'
              AND run_id IN (SELECT run_id FROM observations)),
picked AS (SELECT * FROM cand WHERE started_at = (SELECT max(started_at) FROM cand))
SELECT row_number() OVER (ORDER BY o.run_id, o.batch_id, o.line_no, o.retrieved_at) AS incubator_id,
       o.series, CASE WHEN isnan(o.data) THEN NULL ELSE o.data END AS data, o.date,
       p.started_at AS retrieval_date
FROM observations o JOIN picked p USING (run_id)
"""

QUARANTINE_OBSERVATIONS_SQL = f"""
WITH {_DIMS},
o AS (SELECT *, row_number() OVER (PARTITION BY run_id, batch_id, line_no ORDER BY retrieved_at)
              AS copy_no FROM observations),
c AS (SELECT o.*, r.status, r.start_year, r.end_year,
             o.series IN (SELECT series_code FROM dim_series) AS known
      FROM o LEFT JOIN load_runs r USING (run_id)),
q AS (SELECT *, CASE WHEN status IS NULL OR status <> 'complete' THEN 'run_not_complete'
                     WHEN copy_no > 1 THEN 'repeat'
                     WHEN year(date) NOT BETWEEN start_year AND end_year THEN 'outside_window'
                     WHEN NOT known THEN 'unknown_series' END AS reason FROM c)
SELECT run_id, batch_id, line_no, series, date, retrieved_at, reason FROM q WHERE reason IS NOT NULL
"""

STREAM_DEDUPE_DELIVERIES_SQL = """
SELECT run_id, batch_id, line_no, series, date,
       CASE WHEN isnan(data) THEN NULL ELSE data END AS data, footnote, retrieved_at
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, batch_id, line_no ORDER BY retrieved_at) AS rn
      FROM observations) WHERE rn = 1
"""

FIRST_SEEN_VALUES_SQL = f"""
WITH {_STAGED},
s AS (SELECT o.series, o.date, CASE WHEN isnan(o.data) THEN NULL ELSE o.data END AS data,
             o.retrieved_at, o.run_id
      FROM observations o WHERE o.run_id IN (SELECT run_id FROM runs))
SELECT series, date, data, min(retrieved_at) AS first_seen_at,
       min_by(run_id, (retrieved_at, run_id)) AS run_id
FROM s GROUP BY series, date, data
"""

WRITE_CLUSTERED_SQL = f"""
WITH {_STAGED}, {_DIMS}, {_FACT}
SELECT * FROM fact WHERE series >= 'EHU01' AND series < 'EHU02'
"""

STREAM_REFRESH_SQL = LOAD_HISTORY_SQL

WRITE_JDBC_SQL = f"""
SELECT * FROM ({DIM_MEASURE_BUILD_SQL}) UNION ALL SELECT * FROM ({DIM_MEASURE_BUILD_SQL})
"""

# ---- Decoded responses folded with the staged history ---------------------

_DECODED = """
dec_all AS (
  SELECT r.run_id, r.batch_id, r.prefix, r.start_year, r.end_year, r.requested_at,
         flatten(list_transform(
           from_json(r.payload, '{"series":[{"id":"VARCHAR","points":[{"year":"INTEGER","month":"INTEGER","value":"VARCHAR","note":"VARCHAR"}]}]}').series,
           lambda s: list_transform(s.points, lambda p: {'series': s.id, 'year': p.year,
                                                         'month': p.month, 'value': trim(p.value)}))) AS l
  FROM responses r
  WHERE r.error IS NULL AND r.payload IS NOT NULL AND json_valid(r.payload)),
dec_pts AS (
  SELECT d.*, unnest(range(len(l))) AS i FROM dec_all d),
decoded AS (
  SELECT run_id, batch_id, prefix, start_year, end_year, -epoch_us(requested_at) AS earliness,
         i::INT AS position, l[i + 1].series AS series, l[i + 1].year AS year,
         make_timestamp(l[i + 1].year, l[i + 1].month, 1, 0, 0, 0) AS date,
         CASE WHEN regexp_full_match(l[i + 1].value, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              THEN l[i + 1].value::DOUBLE END AS data
  FROM dec_pts),
dec_complete AS (
  SELECT d.*, r.started_at FROM decoded d JOIN runs r USING (run_id))
"""


def _fold(rows: str, sfx: str) -> str:
    """CTEs folding the rows CTE ``rows`` (staged-row columns) into a fact ``fact{sfx}``."""
    return f"""
vint{sfx} AS (
  SELECT run_id, started_at, series, date, data FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, series, date
                                 ORDER BY batch_id DESC, line_no DESC, earliness DESC) AS rn
    FROM {rows}) WHERE rn = 1),
pairs{sfx} AS (
  SELECT *, lag(run_id) OVER w AS prev_run_id, lag(data) OVER w AS prev_data
  FROM vint{sfx} WINDOW w AS (PARTITION BY series, date ORDER BY started_at, run_id)),
dim_date{sfx} AS (
  SELECT row_number() OVER (ORDER BY first_at, first_run, date) AS date_id, date AS date_full
  FROM (SELECT date, started_at AS first_at, run_id AS first_run FROM (
          SELECT date, started_at, run_id,
                 row_number() OVER (PARTITION BY date ORDER BY started_at, run_id) AS rn
          FROM {rows}) WHERE rn = 1)),
cell{sfx} AS (
  SELECT series, date, arg_max_null(data, (started_at, run_id)) AS data,
         min(started_at) AS first_at, min_by(run_id, (started_at, run_id)) AS first_run
  FROM vint{sfx} GROUP BY series, date),
keyed{sfx} AS (
  SELECT c.*, k.series_id, k.area_id, k.sector_id, k.measure_id, d.date_id
  FROM cell{sfx} c LEFT JOIN keymap k ON c.series = k.series_code
  LEFT JOIN dim_date{sfx} d ON c.date = d.date_full),
fact{sfx} AS (
  SELECT row_number() OVER (ORDER BY first_at, first_run, series, date) AS fact_id,
         series, data, date, series_id, area_id, sector_id, measure_id, date_id,
         first_at AS retrieval_date
  FROM keyed{sfx})
"""


_UNION_ROWS = """
union_rows AS (
  SELECT run_id, batch_id, line_no, series, date, data, started_at, earliness FROM staged
  UNION ALL
  SELECT run_id, batch_id, position, series, date, data, started_at, earliness FROM dec_complete)
"""

_NEWEST_STAGING = """
stg AS (SELECT series, date,
               arg_max_null(data, (started_at, run_id, batch_id, position, earliness)) AS new_data
        FROM dec_complete GROUP BY series, date)
"""

LOOKUP_SERIES_DATE_KEYS_SQL = f"""
WITH {_STAGED}, {_DIMS}, {_FACT}, {_DECODED}
SELECT d.run_id, d.batch_id, d.position, d.series, d.date, d.data, s.series_id, dd.date_id
FROM decoded d LEFT JOIN dim_series s ON d.series = s.series_code
LEFT JOIN dim_date dd ON d.date = dd.date_full
"""

LOOKUP_CODE_KEYS_SQL = f"""
WITH {_STAGED}, {_DIMS}, {_DECODED}
SELECT d.run_id, d.batch_id, d.position, d.series, k.series_id, k.area_id, k.measure_id, k.sector_id
FROM decoded d LEFT JOIN keymap k ON d.series = k.series_code
"""

DETECT_REVISIONS_SQL = f"""
WITH {_STAGED}, {_DIMS}, {_FACT}, {_DECODED}, {_NEWEST_STAGING}
SELECT f.fact_id, f.series, f.data, f.date, f.retrieval_date, s.new_data
FROM fact f JOIN stg s ON f.series = s.series AND f.date = s.date
WHERE f.data IS NOT NULL AND s.new_data IS NOT NULL AND f.data <> s.new_data
"""

DETECT_REVISIONS_NULL_SAFE_SQL = f"""
WITH {_STAGED}, {_DIMS}, {_FACT}, {_DECODED}, {_NEWEST_STAGING}
SELECT f.fact_id, f.series, f.data, f.date, f.retrieval_date, s.new_data
FROM fact f JOIN stg s ON f.series = s.series AND f.date = s.date
WHERE f.data IS DISTINCT FROM s.new_data
"""

UPSERT_FACT_SQL = f"""
WITH {_STAGED}, {_DIMS}, {_FACT}, {_DECODED}, {_NEWEST_STAGING},
kept AS (SELECT f.fact_id, f.series, f.date,
                CASE WHEN s.series IS NULL THEN f.data ELSE s.new_data END AS data,
                f.retrieval_date
         FROM fact f LEFT JOIN stg s ON f.series = s.series AND f.date = s.date),
added AS (SELECT (SELECT max(fact_id) FROM fact) + row_number() OVER (ORDER BY series, date) AS fact_id,
                 series, date, new_data AS data,
                 (SELECT max(started_at) FROM dec_complete) AS retrieval_date
          FROM stg s WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.series = s.series AND f.date = s.date))
SELECT * FROM kept UNION ALL SELECT * FROM added
"""

EXTRACT_DATASET_SQL = f"""
WITH {_STAGED}, {_DECODED},
cand AS (SELECT run_id, started_at FROM runs
         WHERE prefix = 'WH' AND run_id IN (SELECT run_id FROM responses)),
picked AS (SELECT * FROM cand WHERE started_at = (SELECT max(started_at) FROM cand))
SELECT row_number() OVER (ORDER BY d.run_id, d.batch_id, d.series, d.date) AS incubator_id,
       d.run_id, d.series, d.data, d.date, p.started_at AS retrieval_date
FROM decoded d JOIN picked p USING (run_id)
WHERE d.year BETWEEN d.start_year AND d.end_year
"""

REFRESH_LATEST_SQL = f"""
WITH {_STAGED}, {_DIMS}, {_FACT}, {_DECODED}, {_UNION_ROWS}, {_fold("union_rows", "_u")},
old AS (SELECT u.* EXCLUDE (fact_id), f.fact_id FROM fact_u u JOIN fact f USING (series, date)),
new AS (SELECT u.* EXCLUDE (fact_id), (SELECT max(fact_id) FROM fact)
               + row_number() OVER (ORDER BY k.first_at, k.first_run, u.series, u.date) AS fact_id
        FROM fact_u u JOIN keyed_u k USING (series, date)
        WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.series = u.series AND f.date = u.date))
SELECT fact_id, series, data, date, series_id, area_id, sector_id, measure_id, date_id, retrieval_date
FROM old UNION ALL
SELECT fact_id, series, data, date, series_id, area_id, sector_id, measure_id, date_id, retrieval_date
FROM new
"""

REFRESH_RESTART_SQL = f"""
WITH {_STAGED}, {_DIMS}, {_DECODED}, {_UNION_ROWS}, {_fold("union_rows", "_u")}
SELECT row_number() OVER (ORDER BY p.started_at, p.run_id, p.series, p.date) AS archive_id,
       p.series, p.prev_data AS data, p.date, f.series_id, f.area_id, f.sector_id,
       f.measure_id, f.date_id, f.retrieval_date, p.started_at AS archivedate
FROM pairs_u p JOIN fact_u f USING (series, date)
WHERE p.prev_data IS NOT NULL AND p.data IS NOT NULL AND p.prev_data <> p.data
"""

RUN_DATASET_SQL = f"""
WITH {_STAGED}, {_DIMS}, {_DECODED},
cand AS (SELECT run_id, started_at FROM runs
         WHERE prefix = 'UA' AND run_id IN (SELECT run_id FROM responses)),
picked AS (SELECT * FROM cand WHERE started_at = (SELECT max(started_at) FROM cand)),
ua_rows AS (
  SELECT d.run_id, d.batch_id, d.position AS line_no, d.series, d.date, d.data, p.started_at,
         d.earliness
  FROM decoded d JOIN picked p USING (run_id)
  WHERE d.year BETWEEN d.start_year AND d.end_year AND d.year BETWEEN 2025 AND 2026),
run_rows AS (
  SELECT run_id, batch_id, line_no, series, date, data, started_at, earliness FROM staged
  UNION ALL SELECT * FROM ua_rows),
{_fold("run_rows", "_r")}
SELECT * FROM fact_r
"""

# ---- Batches, validation and initialisation -------------------------------

BATCH_SERIES_SQL = f"""
WITH u AS ({SERIES_UNIVERSE_SQL.strip()})
SELECT prefix, (ordinal // 50)::BIGINT AS batch_id, list(series_code ORDER BY ordinal) AS series
FROM u GROUP BY 1, 2
"""

RETRY_BATCHES_SQL = f"""
WITH d AS (SELECT DISTINCT prefix, s AS series FROM (
             SELECT prefix, unnest(series) AS s FROM responses WHERE {_FAILED})),
r AS (SELECT prefix, series, row_number() OVER (PARTITION BY prefix ORDER BY series) - 1 AS o FROM d)
SELECT prefix, (o // 50)::BIGINT AS batch_id, list(series ORDER BY o) AS series FROM r GROUP BY 1, 2
"""

RESUME_EXTRACT_SQL = f"""
WITH u AS ({SERIES_UNIVERSE_SQL.strip()}),
rr AS (SELECT run_id, prefix, status, started_at FROM load_runs
       WHERE run_id IN (SELECT run_id FROM responses)),
last AS (SELECT prefix, arg_max(status, (started_at, run_id)) AS status FROM rr GROUP BY prefix),
req AS (SELECT DISTINCT prefix, s FROM (
          SELECT prefix, unnest(series) AS s FROM responses
          WHERE run_id IN (SELECT run_id FROM rr WHERE status = 'stopped'))),
rem AS (SELECT u.prefix, u.series_code, u.ordinal FROM u
        WHERE u.prefix IN (SELECT prefix FROM last WHERE status = 'stopped')
          AND NOT EXISTS (SELECT 1 FROM req WHERE req.prefix = u.prefix AND req.s = u.series_code)),
r AS (SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY ordinal) - 1 AS o FROM rem)
SELECT prefix, (o // 50)::BIGINT AS batch_id, list(series_code ORDER BY o) AS series
FROM r GROUP BY 1, 2
"""

DECOMPOSE_SERIES_SQL = f"""
WITH {_DIMS},
hs AS (SELECT prefix, prefix IN (SELECT prefix FROM sector_codes) AS has FROM reg),
s AS (SELECT DISTINCT series FROM observations),
j AS (SELECT s.series, hs.prefix, hs.has,
             length(s.series) = 12 + CASE WHEN hs.has THEN 8 ELSE 0 END AS fits
      FROM s LEFT JOIN hs ON substr(s.series, 1, 2) = hs.prefix)
SELECT series, prefix,
       CASE WHEN fits THEN substr(series, 3, 1) END AS seasonal_code,
       CASE WHEN fits THEN substr(series, 4, 7) END AS area_code,
       CASE WHEN fits AND has THEN substr(series, 11, 8) END AS sector_code,
       CASE WHEN fits THEN substr(series, 11 + CASE WHEN has THEN 8 ELSE 0 END, 2) END AS measure_code,
       series IN (SELECT series_code FROM dim_series) AS known
FROM j
"""

VALIDATE_CODE_LISTS_SQL = f"""
WITH codes AS ({CODE_LIST_SCAN_SQL.strip()}),
rules AS (SELECT * FROM (VALUES ('seasonal', 1, false), ('measure', 2, true), ('sector', 8, true),
                                ('area', 7, true)) t(list, w, d)),
rep AS (
  SELECT 'seasonal' AS list, prefix, seasonal_code AS code, seasonal_text AS label, max(c) AS n
  FROM (SELECT *, count(*) OVER (PARTITION BY prefix, seasonal_code, seasonal_text) AS c
        FROM seasonal_codes) GROUP BY ALL
  UNION ALL
  SELECT 'measure', prefix, measure_code, measure_text, max(c)
  FROM (SELECT *, count(*) OVER (PARTITION BY prefix, measure_code, measure_text) AS c
        FROM measure_codes) GROUP BY ALL
  UNION ALL
  SELECT 'sector', prefix, sector_code, sector_text, max(c)
  FROM (SELECT *, count(*) OVER (PARTITION BY prefix, sector_code, sector_text) AS c
        FROM sector_codes) GROUP BY ALL
  UNION ALL
  SELECT 'area', prefix, area_code, area_text, max(c)
  FROM (SELECT *, count(*) OVER (PARTITION BY prefix, area_type_code, area_code, area_text, state,
                                               state_id, area_fips_id) AS c
        FROM area_codes) GROUP BY ALL),
nl AS (SELECT list, prefix, code, count(*) AS nl
       FROM (SELECT DISTINCT list, prefix, code, label FROM codes) GROUP BY ALL),
chk AS (SELECT rep.*, nl.nl, rules.w, rules.d, rep.prefix IN (SELECT prefix FROM datasets) AS known
        FROM rep JOIN nl USING (list, prefix, code) JOIN rules USING (list)),
probs AS (
  SELECT list, prefix, code, label, 'width' AS problem FROM chk WHERE length(code) <> w
  UNION ALL SELECT list, prefix, code, label, 'not_digits' FROM chk
            WHERE d AND NOT regexp_full_match(code, '[0-9]*')
  UNION ALL SELECT list, prefix, code, label, 'null_label' FROM chk WHERE label IS NULL
  UNION ALL SELECT list, prefix, code, label, 'padded_label' FROM chk
            WHERE regexp_matches(label, '^\\s|\\s$')
  UNION ALL SELECT list, prefix, code, label, 'repeated' FROM chk WHERE n > 1
  UNION ALL SELECT list, prefix, code, label, 'relabelled' FROM chk WHERE nl > 1
  UNION ALL SELECT list, prefix, code, label, 'unknown_prefix' FROM chk WHERE NOT known
  UNION ALL
  SELECT l.list, d.prefix, NULL, NULL, 'missing_list'
  FROM datasets d CROSS JOIN (VALUES ('seasonal'), ('measure'), ('area')) l(list)
  WHERE NOT EXISTS (SELECT 1 FROM codes c WHERE c.list = l.list AND c.prefix = d.prefix))
SELECT DISTINCT * FROM probs
"""

INIT_WAREHOUSE_SQL = f"""
SELECT t AS table_name,
       (CASE WHEN t = 'dim_area' THEN (SELECT count(*) FROM ({DIM_AREA_BUILD_SQL.strip()})) ELSE 0 END)::BIGINT
         AS row_count
FROM (VALUES ('dim_series'), ('dim_measure'), ('dim_area'), ('dim_sector'), ('dim_date'),
             ('staging'), ('fact'), ('archive')) v(t)
"""

REPORTING_TABLE_SQL = f"""
WITH f AS ({LOAD_HISTORY_SQL}), s AS ({BUILD_DIMENSIONS_SQL}), a AS ({DIM_AREA_BUILD_SQL}),
     k AS ({DIM_SECTOR_BUILD_SQL}), m AS ({DIM_MEASURE_BUILD_SQL}), d AS ({DATE_DIMENSION_SQL})
SELECT f.series, f.date, d.year, d.month_name, s.prefix_long, s.seasonal_desc, a.area_text, a.state,
       k.sector_text, m.measure_text, f.data
FROM f LEFT JOIN s USING (series_id) LEFT JOIN a USING (area_id) LEFT JOIN k USING (sector_id)
LEFT JOIN m USING (measure_id) LEFT JOIN d USING (date_id)
"""

LOOKUP_BY_ANY_KEY_SQL = f"""
WITH f AS ({LOAD_HISTORY_SQL}),
keyed AS (UNPIVOT f ON series_id, area_id, sector_id, measure_id, date_id INTO NAME key_name VALUE key_id)
SELECT key_name, key_id, fact_id, series, date, data FROM keyed
QUALIFY key_id = max(key_id) OVER (PARTITION BY key_name)
"""

# The last complete full run of EH is treated as if it had not been completed.
_COMPLETE = "WHERE status = 'complete'"
_WITHOUT_LAST = _COMPLETE + """ AND run_id <> (
  SELECT run_id FROM load_runs WHERE status = 'complete' AND prefix = 'EH' AND kind = 'full'
  AND run_id IN (SELECT run_id FROM observations) ORDER BY started_at DESC, run_id DESC LIMIT 1)"""

WITHDRAW_RUN_SQL = f"""
WITH before AS ({LOAD_HISTORY_SQL}),
f AS ({LOAD_HISTORY_SQL.replace(_COMPLETE, _WITHOUT_LAST)}),
a AS ({REVISION_ARCHIVE_SQL.replace(_COMPLETE, _WITHOUT_LAST)})
SELECT 'fact' AS table_name, before.fact_id, f.series, f.date, f.data, f.retrieval_date, NULL::TIMESTAMPTZ AS archivedate
FROM f JOIN before USING (series, date)
UNION ALL
SELECT 'archive', NULL, series, date, data, retrieval_date, archivedate FROM a
"""

INCREMENTAL_REFRESH_SQL = f"""
WITH before AS ({LOAD_HISTORY_SQL}), after AS ({REFRESH_LATEST_SQL}),
cells AS (
  SELECT left(a.series, 2) AS prefix, year(a.date)::INT AS year, b.series IS NULL AS is_new,
         b.series IS NOT NULL AND (a.data IS DISTINCT FROM b.data OR a.retrieval_date IS DISTINCT FROM b.retrieval_date) AS changed
  FROM after a LEFT JOIN before b ON a.series = b.series AND a.date = b.date)
SELECT prefix, year, count(*) AS rows, count(*) FILTER (is_new) AS new_rows, count(*) FILTER (changed) AS changed_rows,
       bool_or(is_new OR changed) AS rewritten
FROM cells GROUP BY prefix, year
"""

HISTORY_REPAIR_PLAN_SQL = f"""
WITH fact AS ({REFRESH_LATEST_SQL}), u AS ({SERIES_UNIVERSE_SQL}),
held AS (SELECT DISTINCT u.prefix, u.ordinal, f.series, year(f.date) AS year
         FROM fact f JOIN u ON u.series_code = f.series WHERE f.series_id IS NOT NULL),
span AS (SELECT prefix, greatest(min(year), 1990) AS lo, max(year) AS hi FROM held GROUP BY prefix),
years AS (SELECT prefix, lo, hi, unnest(range(lo, hi + 1)) AS year FROM span),
windows AS (SELECT prefix, year, lo + (year - lo) // 11 * 11 AS start_year,
                   least(lo + (year - lo) // 11 * 11 + 10, hi) AS end_year FROM years),
lost AS (SELECT DISTINCT s.prefix, s.series, s.ordinal, w.start_year, w.end_year
         FROM (SELECT DISTINCT prefix, series, ordinal FROM held) s JOIN windows w USING (prefix)
         WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.series = s.series AND h.year = w.year)),
cut AS (SELECT *, (row_number() OVER (PARTITION BY prefix, start_year ORDER BY ordinal) - 1) // 50 AS part FROM lost)
SELECT prefix, (row_number() OVER (PARTITION BY prefix ORDER BY start_year, part) - 1)::BIGINT AS batch_id,
       start_year::INT AS start_year, end_year::INT AS end_year, list(series ORDER BY ordinal) AS series
FROM cut GROUP BY prefix, start_year, end_year, part
"""
