"""DuckDB SQL stating what the jobs return, over the landed tables.

It is an independent statement of the same results over the raw tables
(registered as views under their names) and serves as a test for the
Spark jobs; nothing in the jobs runs it.
"""

from __future__ import annotations

# Month columns of a wide file to (key, year, month, mean value), null cells
# kept: DuckDB's UNPIVOT drops nulls, so they travel as NaN and come back null.
_WIDE_MONTHLY = """
SELECT {key_name}, year, month, avg(v) AS {value} FROM (
  SELECT {key_name}, CAST(substr(col, 3, 4) AS INT) AS year,
         CAST(substr(col, 8, 2) AS INT) AS month,
         CASE WHEN isnan(v) THEN NULL ELSE v END AS v
  FROM (UNPIVOT (SELECT {key} AS {key_name}, coalesce(COLUMNS('^m_'), 'nan'::DOUBLE)
                 FROM {table} {where})
        ON COLUMNS('^m_') INTO NAME col VALUE v)
) GROUP BY {key_name}, year, month
"""

# region_name without one trailing '.0', left-padded to five characters.
_ZIP_KEY = ("CASE WHEN length(regexp_replace(region_name, '\\.0$', '')) < 5 "
            "THEN lpad(regexp_replace(region_name, '\\.0$', ''), 5, '0') "
            "ELSE regexp_replace(region_name, '\\.0$', '') END")

ZHVI_SQL = _WIDE_MONTHLY.format(key=_ZIP_KEY, key_name="zipcode", value="zhvi",
                                table="home_values", where="")
RENT_SQL = _WIDE_MONTHLY.format(key=_ZIP_KEY, key_name="zipcode", value="rent",
                                table="rents", where="")
METRO_SALES_SQL = _WIDE_MONTHLY.format(key="region_name", key_name="metro", value="sales_count",
                                       table="metro_sales", where="WHERE region_type = 'msa'")

ZIP_SUPPLY_SQL = """
WITH r AS (
  SELECT regexp_extract(region, '[0-9]{5}') AS zipcode,
         CAST(year(period_begin) AS INT) AS year, CAST(month(period_begin) AS INT) AS month,
         last_updated, CAST(homes_sold AS DOUBLE) AS hs, CAST(new_listings AS DOUBLE) AS nl,
         CAST(inventory AS DOUBLE) AS inv
  FROM (SELECT DISTINCT * FROM market_tracker)
  WHERE region_type = 'zip code' AND property_type = 'All Residential'
), k AS (
  SELECT *, max(last_updated) OVER (PARTITION BY zipcode, year, month) AS newest FROM r
  WHERE zipcode <> '' AND zipcode IN (SELECT zcta5 FROM zip_geo WHERE zcta5 IS NOT NULL)
)
SELECT zipcode, year, month, avg(hs) AS sales_count, avg(nl) AS new_listings,
       avg(inv) AS inventory
FROM k WHERE last_updated = newest GROUP BY zipcode, year, month
"""

MORTGAGE_RATES_SQL = """
WITH w AS (
  SELECT TRY_CAST(c0 AS DATE) AS d, TRY_CAST(c1 AS DOUBLE) AS r FROM rate_sheet
  WHERE regexp_full_match(c0, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(c0 AS DATE) IS NOT NULL
), m AS (
  SELECT year(d) * 12 + month(d) - 1 AS idx, avg(r) AS mortgage_rate FROM w
  WHERE r IS NOT NULL AND NOT isnan(r) GROUP BY 1
), span AS (SELECT unnest(range(min(idx), max(idx) + 1)) AS idx FROM m)
SELECT CAST(idx // 12 AS INT) AS year, CAST(idx % 12 + 1 AS INT) AS month, mortgage_rate
FROM span LEFT JOIN m USING (idx)
"""

LABOR_ENTRIES_SQL = """
WITH p AS (
  SELECT payload_id, county_geoid, fetched_at,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.status') END AS status,
         CASE WHEN json_valid(body) THEN json_extract(body, '$.Results.series[0].data') END AS d
  FROM labor_payloads
), e AS (
  SELECT payload_id, county_geoid, fetched_at, status,
         unnest(from_json(d, '[{"year":"VARCHAR","period":"VARCHAR","value":"VARCHAR"}]')) AS e
  FROM p WHERE d IS NOT NULL
)
SELECT payload_id, county_geoid, fetched_at, status, TRY_CAST(e.year AS INT) AS year,
       CAST(substr(e.period, 2, 2) AS INT) AS month,
       CASE WHEN isnan(TRY_CAST(e.value AS DOUBLE)) THEN NULL
            ELSE TRY_CAST(e.value AS DOUBLE) END AS unemployment_rate
FROM e WHERE regexp_full_match(e.period, 'M(0[1-9]|1[0-2])')
"""

UNEMPLOYMENT_SQL = f"""
SELECT county_geoid, year, month,
       arg_max_null(unemployment_rate, (fetched_at, payload_id)) AS unemployment_rate
FROM ({LABOR_ENTRIES_SQL}) WHERE status = 'REQUEST_SUCCEEDED'
GROUP BY county_geoid, year, month
"""

CENSUS_ROWS_SQL = """
WITH t AS (
  SELECT payload_id, vintage_year, fetched_at, json_transform(body, '[["VARCHAR"]]') AS t
  FROM census_payloads
), r AS (
  SELECT payload_id, vintage_year, fetched_at, t[1] AS header, unnest(t[2:]) AS r FROM t
)
SELECT payload_id, CAST(vintage_year AS INT) AS year, fetched_at,
       substr(r[list_position(header, 'NAME')], 7) AS zipcode,
       r[list_position(header, 'B19013_001E')] AS income_text,
       CASE WHEN isnan(TRY_CAST(r[list_position(header, 'B19013_001E')] AS DOUBLE)) THEN NULL
            ELSE TRY_CAST(r[list_position(header, 'B19013_001E')] AS DOUBLE) END AS median_income,
       CASE WHEN isnan(TRY_CAST(r[list_position(header, 'B01003_001E')] AS DOUBLE)) THEN NULL
            ELSE TRY_CAST(r[list_position(header, 'B01003_001E')] AS DOUBLE) END AS total_population
FROM r
"""

MEDIAN_INCOME_SQL = f"""
WITH rows AS (
  SELECT * FROM ({CENSUS_ROWS_SQL}) WHERE income_text IS DISTINCT FROM '-666666666'
), latest AS (
  SELECT zipcode, year AS vintage,
         arg_max_null(median_income, (fetched_at, payload_id)) AS median_income,
         arg_max_null(total_population, (fetched_at, payload_id)) AS total_population
  FROM rows GROUP BY zipcode, year
), v AS (SELECT DISTINCT vintage_year AS vintage FROM census_payloads),
years AS (
  SELECT y.year, CASE WHEN v.vintage IS NOT NULL THEN y.year
                      WHEN y.year > (SELECT max(vintage) FROM v) THEN (SELECT max(vintage) FROM v)
                 END AS vintage
  FROM (SELECT CAST(unnest(range(2011, 2027)) AS INT) AS year) y
  LEFT JOIN v ON y.year = v.vintage
)
SELECT zipcode, years.year, median_income, total_population
FROM latest JOIN years USING (vintage)
"""

SCHOOL_RATINGS_SQL = """
WITH r AS (
  SELECT campus_number AS campus_id, CAST(rating_year AS INT) AS year,
         CASE WHEN isnan(TRY_CAST(overall_score AS DOUBLE)) THEN NULL
              ELSE TRY_CAST(overall_score AS DOUBLE) END AS score,
         greatest(rating_year, 2019) AS vintage
  FROM school_ratings WHERE overall_score IS DISTINCT FROM '.'
), d AS (
  SELECT DISTINCT ON (campus_id, vintage) substr(school_number, 2) AS campus_id,
         vintage_year AS vintage, substr(school_zip, 1, 5) AS zipcode
  FROM campus_directory
)
SELECT DISTINCT d.zipcode, r.campus_id, r.year, r.score
FROM r LEFT JOIN d USING (campus_id, vintage)
WHERE d.zipcode IS DISTINCT FROM ' '
"""

CRIME_FLAT_SQL = """
WITH p AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM crime_payloads
), m AS (
  SELECT payload_id, agency_ori, agency_name, offense, data_year, fetched_at,
    json_extract(j, '$.offenses.rates."' || agency_name || ' Offenses"') AS R,
    json_extract(j, '$.offenses.actuals."' || agency_name || ' Offenses"') AS A,
    json_extract(j, '$.offenses.actuals."' || agency_name || ' Clearances"') AS C,
    json_extract(j, '$.populations.population."' || agency_name || '"') AS P
  FROM p
), ok AS (
  SELECT * FROM m
  WHERE json_type(R) = 'OBJECT' AND json_type(A) = 'OBJECT' AND json_type(C) = 'OBJECT'
    AND json_type(P) = 'OBJECT'
    AND list_bool_and(list_transform(json_keys(A), lambda k:
          json_extract(R, '$."' || k || '"') IS NOT NULL
          AND json_extract(C, '$."' || k || '"') IS NOT NULL
          AND json_extract(P, '$."' || k || '"') IS NOT NULL))
), k AS (SELECT *, unnest(json_keys(A)) AS k FROM ok)
SELECT payload_id, agency_ori AS agency, offense, CAST(data_year AS INT) AS year,
       CAST(substr(k, 1, 2) AS INT) AS month,
       TRY_CAST(json_extract_string(R, '$."' || k || '"') AS DOUBLE) AS offenses_per_100k,
       TRY_CAST(json_extract_string(A, '$."' || k || '"') AS DOUBLE) AS offenses,
       TRY_CAST(json_extract_string(C, '$."' || k || '"') AS DOUBLE) AS clearances,
       TRY_CAST(json_extract_string(P, '$."' || k || '"') AS DOUBLE) AS population,
       fetched_at
FROM k
"""

CRIME_SQL = f"""
WITH latest AS (
  SELECT * FROM crime_payloads
  QUALIFY row_number() OVER (PARTITION BY agency_ori, offense, data_year
                             ORDER BY fetched_at DESC, payload_id DESC) = 1
), flat AS (
  SELECT * FROM ({CRIME_FLAT_SQL.replace('FROM crime_payloads', 'FROM latest')})
), bridge AS (
  SELECT DISTINCT a.agency, z.zcta5 AS zipcode
  FROM agency_cities a JOIN zip_geo z ON a.city = z.city WHERE z.zcta5 IS NOT NULL
)
SELECT CASE offense WHEN 'V' THEN 'violent' WHEN 'P' THEN 'property' END AS kind,
       bridge.zipcode, flat.agency, year, month, offenses_per_100k, offenses, clearances
FROM flat JOIN bridge USING (agency)
WHERE offenses IS NOT NULL AND offense IN ('V', 'P')
"""

PANEL_SQL = f"""
WITH zhvi AS ({ZHVI_SQL}), zip_supply AS ({ZIP_SUPPLY_SQL}),
mortgage_rates AS ({MORTGAGE_RATES_SQL}),
unemployment AS (SELECT year, month, unemployment_rate FROM ({UNEMPLOYMENT_SQL})
                 WHERE county_geoid = '48001'),
income AS ({MEDIAN_INCOME_SQL}),
schools AS (
  SELECT zipcode, year, avg(score) AS school_rating_mean, max(score) AS school_rating_max,
         CAST(count(score) AS DOUBLE) AS school_count
  FROM ({SCHOOL_RATINGS_SQL}) WHERE zipcode IS NOT NULL GROUP BY zipcode, year
), crime AS ({CRIME_SQL}),
crime_agg AS (
  SELECT zipcode, year, month,
    CASE WHEN count(*) FILTER (kind = 'violent') > 0 THEN coalesce(sum(offenses) FILTER (kind = 'violent'), 0) END AS violent_offenses,
    CASE WHEN count(*) FILTER (kind = 'violent') > 0 THEN coalesce(sum(clearances) FILTER (kind = 'violent'), 0) END AS violent_clearances,
    CASE WHEN count(*) FILTER (kind = 'violent') > 0 THEN coalesce(sum(offenses_per_100k) FILTER (kind = 'violent'), 0) END AS violent_offenses_per_100k,
    CASE WHEN count(*) FILTER (kind = 'property') > 0 THEN coalesce(sum(offenses) FILTER (kind = 'property'), 0) END AS property_offenses,
    CASE WHEN count(*) FILTER (kind = 'property') > 0 THEN coalesce(sum(clearances) FILTER (kind = 'property'), 0) END AS property_clearances,
    CASE WHEN count(*) FILTER (kind = 'property') > 0 THEN coalesce(sum(offenses_per_100k) FILTER (kind = 'property'), 0) END AS property_offenses_per_100k
  FROM crime GROUP BY zipcode, year, month
), joined AS (
  SELECT z.zipcode, z.year, z.month, z.zhvi, s.sales_count, s.new_listings, s.inventory,
         m.mortgage_rate, u.unemployment_rate, i.median_income, i.total_population,
         sc.school_rating_mean, sc.school_rating_max, sc.school_count,
         c.violent_offenses, c.violent_clearances, c.violent_offenses_per_100k,
         c.property_offenses, c.property_clearances, c.property_offenses_per_100k
  FROM zhvi z
  LEFT JOIN zip_supply s USING (zipcode, year, month)
  LEFT JOIN mortgage_rates m ON m.year = z.year AND m.month = z.month
  LEFT JOIN unemployment u ON u.year = z.year AND u.month = z.month
  JOIN income i ON i.zipcode = z.zipcode AND i.year = z.year
  LEFT JOIN schools sc ON sc.zipcode = z.zipcode AND sc.year = z.year
  LEFT JOIN crime_agg c ON c.zipcode = z.zipcode AND c.year = z.year AND c.month = z.month
)
SELECT zipcode, year, month, zhvi, sales_count, new_listings, inventory, mortgage_rate,
  unemployment_rate,
  last(median_income IGNORE NULLS) OVER w AS median_income,
  last(total_population IGNORE NULLS) OVER w AS total_population,
  last(school_rating_mean IGNORE NULLS) OVER w AS school_rating_mean,
  last(school_rating_max IGNORE NULLS) OVER w AS school_rating_max,
  last(school_count IGNORE NULLS) OVER w AS school_count,
  violent_offenses, violent_clearances, violent_offenses_per_100k,
  property_offenses, property_clearances, property_offenses_per_100k
FROM joined
WINDOW w AS (PARTITION BY zipcode ORDER BY year, month
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_FILLED = ["zhvi", "sales_count", "new_listings", "inventory", "mortgage_rate",
           "unemployment_rate", "median_income", "total_population", "school_rating_mean",
           "school_rating_max", "school_count", "violent_offenses", "violent_clearances",
           "violent_offenses_per_100k", "property_offenses", "property_clearances",
           "property_offenses_per_100k"]

MASTER_SQL = f"""
WITH panel AS ({PANEL_SQL}), filled AS (
  SELECT zipcode, year, month,
    {", ".join(f"last({c} IGNORE NULLS) OVER w AS {c}" for c in _FILLED)}
  FROM panel
  WINDOW w AS (PARTITION BY zipcode ORDER BY year, month
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), lagged AS (
  SELECT *,
    lag(zhvi, 1) OVER o AS zhvi_lag1m, lag(zhvi, 3) OVER o AS zhvi_lag3m,
    lag(zhvi, 6) OVER o AS zhvi_lag6m,
    violent_offenses_per_100k + property_offenses_per_100k AS total_offenses_per_100k,
    sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
    CAST(floor((month - 1) / 3) + 1 AS INT) AS quarter,
    lead(zhvi, 3) OVER o AS target_zhvi_3m, lead(zhvi, 6) OVER o AS target_zhvi_6m
  FROM filled WINDOW o AS (PARTITION BY zipcode ORDER BY year, month)
)
SELECT *, (zhvi / NULLIF(target_zhvi_3m, 0) - 1) * 100 AS target_zhvi_3m_pct,
          (zhvi / NULLIF(target_zhvi_6m, 0) - 1) * 100 AS target_zhvi_6m_pct
FROM lagged
"""


def _over_master(body: str) -> str:
    return f"WITH master AS ({MASTER_SQL})\n{body}"


_ZIP_ORDER = "PARTITION BY zipcode ORDER BY year, month"


def _pct(now: str, before: str) -> str:
    return f"({now} / NULLIF({before}, 0) - 1) * 100"


PRICE_MOMENTUM_SQL = _over_master(
    "SELECT zipcode, year, month, "
    + ", ".join(f"{_pct('zhvi', f'lag(zhvi, {k}) OVER w')} AS zhvi_pct_change_{k}m"
                for k in (1, 3, 6))
    + f" FROM master WINDOW w AS ({_ZIP_ORDER})")

DRIVER_LAGS_SQL = _over_master(
    "SELECT zipcode, year, month, "
    + ", ".join(f"lag({c}, {k}) OVER w AS {c}_lag{k}m"
                for c in ("inventory", "new_listings", "mortgage_rate", "unemployment_rate")
                for k in (1, 3, 6))
    + f" FROM master WINDOW w AS ({_ZIP_ORDER})")


def _trailing(c: str, width: int, fn: str) -> str:
    frame = f"({_ZIP_ORDER} ROWS BETWEEN {width} PRECEDING AND 1 PRECEDING)"
    return f"CASE WHEN count({c}) OVER {frame} = {width} THEN {fn}({c}) OVER {frame} END"


ROLLING_STATS_SQL = _over_master(
    "SELECT zipcode, year, month, "
    + ", ".join(f"{_trailing(c, w, 'avg')} AS {c}_roll{w}m_mean, "
                f"{_trailing(c, w, 'stddev_samp')} AS {c}_roll{w}m_std"
                for c in ("zhvi", "inventory", "new_listings", "sales_count") for w in (3, 6))
    + " FROM master")

ROLLING_MACRO_SQL = _over_master(
    "SELECT zipcode, year, month, "
    + ", ".join(f"{_trailing(c, 3, 'avg')} AS {c}_roll3m_mean"
                for c in ("mortgage_rate", "unemployment_rate"))
    + " FROM master")

YEAR_OVER_YEAR_SQL = _over_master(
    "SELECT zipcode, year, month, "
    + ", ".join(f"{_pct(c, f'lag({c}, 12) OVER w')} AS {c}_yoy_percent"
                for c in ("zhvi", "median_income", "unemployment_rate", "sales_count",
                          "inventory", "new_listings"))
    + f" FROM master WINDOW w AS ({_ZIP_ORDER})")

PRICE_TO_INCOME_SQL = _over_master(
    "SELECT zipcode, year, month, zhvi / NULLIF(median_income, 0) AS price_to_income_ratio "
    "FROM master")

_PAYMENT = ("0.8 * zhvi * (mortgage_rate / 1200) "
            "/ NULLIF(1 - pow(1 + mortgage_rate / 1200, -360), 0)")
MORTGAGE_AFFORDABILITY_SQL = _over_master(
    f"SELECT zipcode, year, month, {_PAYMENT} AS monthly_payment, "
    f"({_PAYMENT}) / NULLIF(median_income / 12, 0) AS mortgage_affordability FROM master")

MONTHS_OF_SUPPLY_SQL = _over_master(
    "SELECT zipcode, year, month, inventory / NULLIF(sales_count, 0) AS months_of_supply "
    "FROM master")

ABSORPTION_RATE_SQL = _over_master(
    "SELECT zipcode, year, month, sales_count / NULLIF(new_listings, 0) AS absorption_rate "
    "FROM master")

PRICE_TO_CRIME_SQL = _over_master(
    "SELECT zipcode, year, month, "
    "zhvi / NULLIF(total_offenses_per_100k + 1, 0) AS price_to_crime, "
    "zhvi / NULLIF(violent_offenses_per_100k + 1, 0) AS price_to_violent, "
    "zhvi / NULLIF(property_offenses_per_100k + 1, 0) AS price_to_property FROM master")

_NEWEST = "QUALIFY row_number() OVER (PARTITION BY zipcode ORDER BY year DESC, month DESC) = 1"

LATEST_SNAPSHOT_SQL = _over_master(
    "SELECT zipcode, year, month, zhvi AS current_zhvi, "
    "struct_pack(mortgage_rate, unemployment_rate, median_income, inventory, sales_count, "
    "new_listings) AS market_information, "
    "struct_pack(school_rating_mean, violent_offenses_per_100k, property_offenses_per_100k) "
    f"AS additional_factors FROM master {_NEWEST}")

LOOKUP_PERIOD_SQL = _over_master(
    "SELECT zipcode, zhvi, mortgage_rate, unemployment_rate, median_income, inventory, "
    "sales_count, new_listings, school_rating_mean, violent_offenses_per_100k, "
    "property_offenses_per_100k FROM master WHERE year = 2022 AND month = 6")

MARKET_HISTORY_SQL = _over_master(
    "SELECT zipcode, year, month, zhvi, zhvi_lag1m, zhvi_lag3m, zhvi_lag6m, target_zhvi_3m, "
    "target_zhvi_6m, count(*) OVER (PARTITION BY zipcode) AS record_count "
    "FROM master WHERE year >= 2018 ORDER BY zipcode, year, month")

PRICE_HISTORY_SQL = (f"WITH zhvi AS ({ZHVI_SQL}) SELECT zipcode, year, month, zhvi FROM zhvi "
                     "WHERE year BETWEEN 2010 AND 2024 ORDER BY zipcode, year, month")

LIST_ZIPCODES_SQL = (f"WITH zhvi AS ({ZHVI_SQL}) SELECT list_sort(list(DISTINCT zipcode)) "
                     "AS zipcodes, count(DISTINCT zipcode) AS count FROM zhvi")

PROFILE_PANEL_SQL = f"""
WITH panel AS ({PANEL_SQL})
SELECT count(*) AS row_count, 20 AS column_count, count(DISTINCT zipcode) AS distinct_zipcodes,
  CAST(min(year * 12 + month - 1) // 12 AS INT) AS first_year,
  CAST(min(year * 12 + month - 1) % 12 + 1 AS INT) AS first_month,
  CAST(max(year * 12 + month - 1) // 12 AS INT) AS last_year,
  CAST(max(year * 12 + month - 1) % 12 + 1 AS INT) AS last_month
FROM panel
"""

_MODEL_FEATURES = ["sales_count", "new_listings", "inventory", "unemployment_rate",
                   "mortgage_rate", "median_income", "total_population", "zhvi_lag1m",
                   "zhvi_lag3m", "zhvi_lag6m", "total_offenses_per_100k"]
_SCORING = [c for c in _FILLED if c != "zhvi"] + [
    "zhvi_lag1m", "zhvi_lag3m", "zhvi_lag6m", "total_offenses_per_100k", "month_sin",
    "month_cos", "quarter"]


def _all_present(cols: list[str]) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in cols)


SELECT_FEATURES_SQL = _over_master(
    f"SELECT zipcode, year, month, {', '.join(_SCORING)} FROM master "
    f"WHERE {_all_present(_SCORING)}")


def _model_rows(target: str) -> str:
    return (f"SELECT '{target}' AS target, zipcode, year, month, zhvi, {target} AS label, "
            f"CASE WHEN year < 2023 THEN 'train' ELSE 'test' END AS split, "
            f"{', '.join(_MODEL_FEATURES)} FROM master "
            f"WHERE {_all_present([target, *_MODEL_FEATURES])}")


TIME_SPLIT_SQL = _over_master(
    "SELECT target, zipcode, year, month, label, split FROM ("
    + _model_rows("target_zhvi_3m") + " UNION ALL " + _model_rows("target_zhvi_6m") + ")")

NAIVE_FORECAST_METRICS_SQL = _over_master(
    "SELECT target, split, count(*) AS n_rows, avg(abs(label - zhvi)) AS mae, "
    "sqrt(avg((label - zhvi) ^ 2)) AS rmse, "
    "avg(abs(label - zhvi) / greatest(abs(label), 2.220446049250313e-16)) AS mape, "
    "1 - avg((label - zhvi) ^ 2) / NULLIF(var_pop(label), 0) AS r2 FROM ("
    + _model_rows("target_zhvi_3m") + " UNION ALL " + _model_rows("target_zhvi_6m")
    + ") GROUP BY target, split")

DIRECTIONAL_ACCURACY_SQL = _over_master(
    "SELECT target, split, count(*) AS n_rows, avg(CASE WHEN sign(p) = sign(label) THEN 1.0 "
    "ELSE 0.0 END) AS directional_accuracy FROM ("
    + " UNION ALL ".join(
        f"SELECT target, split, label, (zhvi_lag{h}m / NULLIF(zhvi, 0) - 1) * 100 AS p "
        f"FROM ({_model_rows(f'target_zhvi_{h}m_pct')})" for h in (3, 6))
    + ") WHERE p IS NOT NULL GROUP BY target, split")

PREVIEW_TRAINING_ROWS_SQL = _over_master(
    f"SELECT zipcode, year, month, {', '.join(_MODEL_FEATURES)} FROM ("
    + _model_rows("target_zhvi_6m") + ") WHERE split = 'train' "
    "ORDER BY zipcode, year, month LIMIT 5")

EXPANDING_FOLDS_SQL = _over_master(
    "SELECT fold, year, month, role FROM ("
    "SELECT u.fold, u.year, u.month, CASE "
    "WHEN u.unit BETWEEN u.n - (4 - u.fold) * (u.n // 4) + 1 AND u.n - (3 - u.fold) * (u.n // 4) "
    "THEN 'test' WHEN u.unit <= u.n - (4 - u.fold) * (u.n // 4) THEN 'train' END AS role "
    "FROM (SELECT *, CAST(unnest(range(1, 4)) AS INT) AS fold FROM ("
    "SELECT year, month, row_number() OVER (ORDER BY year, month) AS unit, "
    "count(*) OVER () AS n FROM (SELECT DISTINCT year, month FROM ("
    + _model_rows("target_zhvi_3m") + ") WHERE split = 'train'))) u) WHERE role IS NOT NULL")

ZIP_MARKET_SCORECARD_SQL = _over_master(
    "SELECT zipcode, year, month, zhvi, zhvi_pct_change_6m, zhvi_yoy_percent, "
    "price_to_income_ratio, mortgage_affordability, months_of_supply, absorption_rate FROM ("
    f"SELECT zipcode, year, month, zhvi, {_pct('zhvi', 'lag(zhvi, 6) OVER w')} AS zhvi_pct_change_6m, "
    f"{_pct('zhvi', 'lag(zhvi, 12) OVER w')} AS zhvi_yoy_percent, "
    "zhvi / NULLIF(median_income, 0) AS price_to_income_ratio, "
    f"({_PAYMENT}) / NULLIF(median_income / 12, 0) AS mortgage_affordability, "
    "inventory / NULLIF(sales_count, 0) AS months_of_supply, "
    "sales_count / NULLIF(new_listings, 0) AS absorption_rate "
    f"FROM master WINDOW w AS ({_ZIP_ORDER})) {_NEWEST}")

TOP_PRICE_MOMENTUM_SQL = _over_master(
    "SELECT CAST(row_number() OVER (ORDER BY zhvi_pct_change_6m DESC, zipcode) AS INT) AS rank, "
    "zipcode, year, month, zhvi, zhvi_pct_change_6m FROM ("
    f"SELECT zipcode, year, month, zhvi, {_pct('zhvi', 'lag(zhvi, 6) OVER w')} "
    f"AS zhvi_pct_change_6m FROM master WINDOW w AS ({_ZIP_ORDER}) {_NEWEST}) "
    "WHERE zhvi_pct_change_6m IS NOT NULL ORDER BY rank LIMIT 10")

SCAN_COUNTY_CROSSWALK_SQL = ("SELECT DISTINCT zcta5 AS zipcode FROM zip_geo "
                             "WHERE county_geoid = '48001' AND zcta5 IS NOT NULL")
SCAN_LOOKUP_SQL = "SELECT agency, agency_name, city FROM agency_cities"
AGENCY_ZIP_BRIDGE_SQL = ("SELECT DISTINCT z.zcta5 AS zipcode, a.agency FROM zip_geo z "
                         "LEFT JOIN agency_cities a ON z.city = a.city WHERE z.zcta5 IS NOT NULL")

UNPIVOT_SERIES_SQL = """
SELECT region_id, region_name,
       make_date(CAST(substr(col, 3, 4) AS INT), CAST(substr(col, 8, 2) AS INT),
                 CAST(substr(col, 11, 2) AS INT)) AS date,
       CASE WHEN isnan(v) THEN NULL ELSE v END AS value
FROM (UNPIVOT (SELECT region_id, region_name, coalesce(COLUMNS('^m_'), 'nan'::DOUBLE)
               FROM home_values) ON COLUMNS('^m_') INTO NAME col VALUE v)
"""

_NUM = "CASE WHEN isnan(TRY_CAST({c} AS DOUBLE)) THEN NULL ELSE TRY_CAST({c} AS DOUBLE) END"
SCAN_RATE_SHEET_SQL = (
    "SELECT CAST(c0 AS DATE) AS week, "
    + ", ".join(f"{_NUM.format(c=f'c{i + 1}')} AS {n}" for i, n in enumerate(
        ["rate_30yr", "fees_30yr", "rate_15yr", "fees_15yr", "rate_arm", "fees_arm",
         "margin_arm", "spread_30yr_arm"]))
    + " FROM rate_sheet WHERE regexp_full_match(c0, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND TRY_CAST(c0 AS DATE) IS NOT NULL")

FLATTEN_LABOR_SERIES_SQL = (f"SELECT payload_id, county_geoid, year, month, unemployment_rate "
                            f"FROM ({LABOR_ENTRIES_SQL})")
FLATTEN_CENSUS_TABLE_SQL = (f"SELECT payload_id, year, zipcode, median_income, total_population "
                            f"FROM ({CENSUS_ROWS_SQL})")
FLATTEN_CRIME_SUMMARY_SQL = (
    "SELECT payload_id, agency, offense, year, month, offenses_per_100k, offenses, clearances, "
    f"population FROM ({CRIME_FLAT_SQL})")

CONFORM_SCHOOL_RATINGS_SQL = """
SELECT replace(campus_number, chr(10), ' ') AS campus_id,
       replace(district_name, chr(10), ' ') AS district,
       replace(CASE WHEN rating_year = 2018 THEN substr(region_name, 12)
                    ELSE substr(region_name, 11) END, chr(10), ' ') AS region,
       replace(county_name, chr(10), ' ') AS county,
       replace(overall_score, chr(10), ' ') AS score, CAST(rating_year AS INT) AS year
FROM school_ratings WHERE rating_year IN (2018, 2019) OR rating_year >= 2022
"""

SCAN_CAMPUS_DIRECTORY_SQL = ("SELECT substr(school_number, 2) AS campus_id, "
                             "CAST(vintage_year AS INT) AS year, school_name AS campus, "
                             "school_zip FROM campus_directory")

RENT_YIELD_SQL = (
    f"WITH rent AS ({RENT_SQL}), zhvi AS ({ZHVI_SQL}) "
    "SELECT zipcode, year, month, rent, zhvi, rent * 12 / NULLIF(zhvi, 0) * 100 AS gross_yield_pct "
    "FROM rent JOIN zhvi USING (zipcode, year, month)")
