"""Jobs over a folder of landed tables: each takes (spark, base folder) and
returns its result as a DataFrame.

The processed tables, panel and master are stored once per input folder
under the session's work folder (see ``StoredLayers``), so jobs that start
from master share one computation. Models are saved in a model store keyed
by the inputs and settings; a job that needs them trains them only when the
store has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipcast.models import forecast as fc
from zipcast.models import (
    backtest, intervals, local, metrics, percent, permutation, ranges, split, training, tuning, year_ahead,
)
from zipcast.models.forest import ForestSettings, ModelStore
from zipcast.operators import allocation, comparable, counties, features, market, profile, regions
from zipcast.plans.catalog import Publisher
from zipcast.plans.layers import StoredLayers
from zipcast.plans.storage import append_missing_partitions, materialize
from zipcast.schemas import LEVEL_TARGETS, PROCESSED_SCHEMAS
from zipcast.session import fingerprint, work_dir
from zipcast.sources import lookups, payloads, rates, rejects, schools, tracker, wide
from zipcast.sources.raw import read_raw, table_path
from zipcast.streaming.crime import run_crime_stream
from zipcast.streaming.zip_supply import run_zip_supply_stream

DEFAULT_FOREST = ForestSettings()


def layers(spark: SparkSession, base: str) -> StoredLayers:
    return StoredLayers(spark, base)


def master_of(spark: SparkSession, base: str) -> DataFrame:
    return layers(spark, base).master()


# -- ingest: landed tables to processed tables --------------------------------

def ingest_zhvi(spark: SparkSession, base: str) -> DataFrame:
    """Wide ZIP home values to the monthly zhvi table."""
    return layers(spark, base).table("zhvi")


def ingest_rent(spark: SparkSession, base: str) -> DataFrame:
    """Wide ZIP rents to the monthly rent table."""
    return layers(spark, base).table("rent")


def ingest_metro_sales(spark: SparkSession, base: str) -> DataFrame:
    """Wide metro sales to a monthly table keyed by metro."""
    return layers(spark, base).table("sales")


def ingest_zip_supply(spark: SparkSession, base: str) -> DataFrame:
    """The market tracker reduced to monthly ZIP supply."""
    return layers(spark, base).table("zip_supply")


def ingest_mortgage_rates(spark: SparkSession, base: str) -> DataFrame:
    """The weekly rate sheet resampled to a monthly 30-year rate."""
    return layers(spark, base).table("mortgage_rates")


def ingest_unemployment(spark: SparkSession, base: str) -> DataFrame:
    """Labor payloads to monthly unemployment per county."""
    return layers(spark, base).table("unemployment")


def ingest_median_income(spark: SparkSession, base: str) -> DataFrame:
    """Census payloads to yearly ZIP income and population."""
    return layers(spark, base).table("median_income")


def ingest_school_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Campus ratings with the ZIP of the matching directory year."""
    return layers(spark, base).table("school_ratings")


def ingest_crime(spark: SparkSession, base: str) -> DataFrame:
    """Crime payloads fanned out to ZIPs: violent and property rows, stored by kind."""
    return layers(spark, base).table("crime")


# -- scans and flattening of single sources -----------------------------------

def unpivot_series(spark: SparkSession, base: str) -> DataFrame:
    return wide.unpivot_series(read_raw(spark, base, "home_values"))


def scan_rate_sheet(spark: SparkSession, base: str) -> DataFrame:
    return rates.scan_rate_sheet(read_raw(spark, base, "rate_sheet"))


def flatten_labor_series(spark: SparkSession, base: str) -> DataFrame:
    return payloads.flatten_labor_series(read_raw(spark, base, "labor_payloads"))


def flatten_census_table(spark: SparkSession, base: str) -> DataFrame:
    return payloads.flatten_census_table(read_raw(spark, base, "census_payloads")).select(
        "payload_id", "year", "zipcode", "median_income", "total_population")


def flatten_crime_summary(spark: SparkSession, base: str) -> DataFrame:
    return payloads.flatten_crime_summary(read_raw(spark, base, "crime_payloads")).drop(
        "fetched_at")


def conform_school_ratings(spark: SparkSession, base: str) -> DataFrame:
    return schools.conform_school_ratings(read_raw(spark, base, "school_ratings"))


def scan_campus_directory(spark: SparkSession, base: str) -> DataFrame:
    return schools.scan_campus_directory(read_raw(spark, base, "campus_directory"))


def scan_county_crosswalk(spark: SparkSession, base: str, county_geoid: str = "48001"
                          ) -> DataFrame:
    return lookups.county_zips(read_raw(spark, base, "zip_geo"), county_geoid)


def scan_lookup(spark: SparkSession, base: str) -> DataFrame:
    return lookups.agency_lookup(read_raw(spark, base, "agency_cities"))


def agency_zip_bridge(spark: SparkSession, base: str) -> DataFrame:
    return lookups.agency_zip_bridge(read_raw(spark, base, "zip_geo"),
                                     read_raw(spark, base, "agency_cities"))


def approx_tracker_profile(spark: SparkSession, base: str) -> DataFrame:
    return tracker.tracker_profile(read_raw(spark, base, "market_tracker"))


# -- panel, master and their profiles ------------------------------------------

def build_panel(spark: SparkSession, base: str) -> DataFrame:
    return layers(spark, base).panel()


def build_master(spark: SparkSession, base: str) -> DataFrame:
    return master_of(spark, base)


def build_county_masters(spark: SparkSession, base: str) -> DataFrame:
    """The stored master table of every county, with the county's own unemployment rate."""
    stored = layers(spark, base)
    return materialize(spark, f"{stored.folder('master')}/counties", lambda: counties.build_county_masters(
        stored.master(), stored.data.raw("zip_geo"), stored.table("unemployment")))


def list_zipcodes(spark: SparkSession, base: str) -> DataFrame:
    return profile.list_zipcodes(layers(spark, base).table("zhvi"))


def profile_panel(spark: SparkSession, base: str) -> DataFrame:
    return profile.profile_panel(layers(spark, base).panel())


def profile_nulls(spark: SparkSession, base: str) -> DataFrame:
    return profile.profile_nulls(layers(spark, base).panel())


def table_counts(spark: SparkSession, base: str) -> DataFrame:
    stored = layers(spark, base)
    tables = {name: stored.table(name) for name in
              ["zhvi", "rent", "sales", "zip_supply", "mortgage_rates", "unemployment",
               "median_income", "school_ratings"]}
    tables["crime_violent"] = stored.crime_table("violent")
    tables["crime_property"] = stored.crime_table("property")
    tables["panel"] = stored.panel()
    tables["master"] = stored.master()
    return profile.table_counts(tables)


# -- features over master -------------------------------------------------------

def price_momentum(spark: SparkSession, base: str) -> DataFrame:
    return features.price_momentum(master_of(spark, base))


def driver_lags(spark: SparkSession, base: str) -> DataFrame:
    return features.driver_lags(master_of(spark, base))


def rolling_stats(spark: SparkSession, base: str) -> DataFrame:
    return features.rolling_stats(master_of(spark, base))


def rolling_macro(spark: SparkSession, base: str) -> DataFrame:
    return features.rolling_macro(master_of(spark, base))


def year_over_year(spark: SparkSession, base: str) -> DataFrame:
    return features.year_over_year(master_of(spark, base))


def price_to_income(spark: SparkSession, base: str) -> DataFrame:
    return features.price_to_income(master_of(spark, base))


def mortgage_affordability(spark: SparkSession, base: str) -> DataFrame:
    return features.mortgage_affordability(master_of(spark, base))


def months_of_supply(spark: SparkSession, base: str) -> DataFrame:
    return features.months_of_supply(master_of(spark, base))


def absorption_rate(spark: SparkSession, base: str) -> DataFrame:
    return features.absorption_rate(master_of(spark, base))


def price_to_crime(spark: SparkSession, base: str) -> DataFrame:
    return features.price_to_crime(master_of(spark, base))


# -- market lookups ---------------------------------------------------------------

def price_history(spark: SparkSession, base: str, year_start: int | None = 2010,
                  year_end: int | None = 2024) -> DataFrame:
    return market.price_history(layers(spark, base).table("zhvi"), year_start, year_end)


def market_history(spark: SparkSession, base: str, year_start: int | None = 2018,
                   year_end: int | None = None) -> DataFrame:
    return market.market_history(master_of(spark, base), year_start, year_end)


def latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return market.latest_snapshot(master_of(spark, base))


def comparable_zips(spark: SparkSession, base: str) -> DataFrame:
    """For every ZIP, the ten whose housing markets are most like its own today."""
    return comparable.comparable_zips(latest_snapshot(spark, base))


def lookup_period(spark: SparkSession, base: str, year: int = 2022, month: int = 6
                  ) -> DataFrame:
    return market.lookup_period(master_of(spark, base), year, month)


def zip_market_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return market.zip_market_scorecard(master_of(spark, base))


def top_price_momentum(spark: SparkSession, base: str) -> DataFrame:
    return market.top_price_momentum(master_of(spark, base))


def rent_to_price(spark: SparkSession, base: str) -> DataFrame:
    """One month's rent as a fraction of the home value, for every row of master."""
    stored = layers(spark, base)
    return market.rent_to_price(stored.master(), stored.table("rent"))


def region_trends(spark: SparkSession, base: str) -> DataFrame:
    """Monthly home value, its yearly change and supply per state, metro and county."""
    stored = layers(spark, base)
    return regions.region_trends(read_raw(spark, base, "home_values"), stored.table("zhvi"),
                                 stored.table("zip_supply"))


def rent_yield(spark: SparkSession, base: str) -> DataFrame:
    """Annual rent as a percent of home value per ZIP and month."""
    stored = layers(spark, base)
    return market.rent_yield(stored.table("rent"), stored.table("zhvi"))


def allocate_crime(spark: SparkSession, base: str) -> DataFrame:
    """Monthly crime counts per ZIP that add up to those of each agency."""
    stored = layers(spark, base)
    region = stored.data.region
    population = payloads.median_income(stored.data.raw("census_payloads"), region.income_first_year,
                                        region.income_last_year, with_unavailable=True)
    return allocation.allocate_crime(stored.table("crime"), population)


# -- model inputs and baselines ------------------------------------------------------

def select_features(spark: SparkSession, base: str) -> DataFrame:
    return split.select_features(master_of(spark, base))


def time_split(spark: SparkSession, base: str) -> DataFrame:
    return split.time_split(master_of(spark, base))


def preview_training_rows(spark: SparkSession, base: str) -> DataFrame:
    return split.preview_training_rows(master_of(spark, base))


def expanding_folds(spark: SparkSession, base: str) -> DataFrame:
    train = split.model_rows(master_of(spark, base), "target_zhvi_3m").where(
        F.col("split") == "train")
    return split.expanding_folds(train).drop("unit")


def leak_free_training_set(spark: SparkSession, base: str) -> DataFrame:
    """Training rows by calendar month; those whose label falls in the test period are purged."""
    return split.leak_free_training_set(master_of(spark, base))


def naive_forecast_metrics(spark: SparkSession, base: str) -> DataFrame:
    return metrics.naive_forecast_metrics(master_of(spark, base))


def directional_accuracy(spark: SparkSession, base: str) -> DataFrame:
    return metrics.directional_accuracy(master_of(spark, base))


# -- models ------------------------------------------------------------------------------

def model_store(spark: SparkSession, base: str, settings: ForestSettings = DEFAULT_FOREST,
                kind: str = "trained") -> ModelStore:
    key = fingerprint(layers(spark, base).key("master"), settings)
    return ModelStore(spark, f"{work_dir(spark)}/models/{key}/{kind}")


def models_of(spark: SparkSession, base: str, settings: ForestSettings = DEFAULT_FOREST):
    return training.trained_models(master_of(spark, base), model_store(spark, base, settings),
                                   settings)


def train_forecast_models(spark: SparkSession, base: str,
                          settings: ForestSettings = DEFAULT_FOREST) -> DataFrame:
    """Train and save one forest per horizon, and log the run."""
    master = master_of(spark, base)
    store = model_store(spark, base, settings)
    summary = training.train_forecast_models(master, store, settings)
    models = {t: store.load(t) for t in LEVEL_TARGETS}
    log_run(spark, base, master, models)
    return summary


def evaluate_forecast_models(spark: SparkSession, base: str) -> DataFrame:
    return training.evaluate_forecast_models(master_of(spark, base), models_of(spark, base))


def feature_importance(spark: SparkSession, base: str) -> DataFrame:
    return training.feature_importance(master_of(spark, base), models_of(spark, base))


def permutation_importance(spark: SparkSession, base: str) -> DataFrame:
    """What each feature is worth on unseen months: the rise in error when its values are shuffled."""
    return permutation.permutation_importance(master_of(spark, base), models_of(spark, base))


def residuals(spark: SparkSession, base: str) -> DataFrame:
    return training.residuals(master_of(spark, base), models_of(spark, base))


def model_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    master = master_of(spark, base)
    models_of(spark, base)
    store = model_store(spark, base)
    copy = ModelStore(spark, f"{store.root}-roundtrip")
    return training.model_roundtrip(master, store, copy)


def run_log_path(spark: SparkSession) -> str:
    return f"{work_dir(spark)}/run_log"


def log_run(spark: SparkSession, base: str, master: DataFrame, models) -> DataFrame:
    run_id = training.new_run_id()
    entries = training.run_log_entries(
        training.evaluate_forecast_models(master, models),
        training.feature_importance(master, models), run_id)
    return training.append_run_log(entries, run_log_path(spark), run_id)


def run_log(spark: SparkSession, base: str) -> DataFrame:
    """Append this run's test metrics and importances to the run log."""
    master = master_of(spark, base)
    return log_run(spark, base, master, models_of(spark, base))


def forecast_all_zips(spark: SparkSession, base: str) -> DataFrame:
    return fc.forecast_all_zips(master_of(spark, base), models_of(spark, base))


def top_forecast_gainers(spark: SparkSession, base: str) -> DataFrame:
    return fc.top_forecast_gainers(forecast_all_zips(spark, base))


def forecast_backtest(spark: SparkSession, base: str,
                      settings: ForestSettings = DEFAULT_FOREST) -> DataFrame:
    """Monthly error of forecasts made year by year; the forecasts themselves are stored."""
    stored = layers(spark, base)
    path = f"{work_dir(spark)}/backtest/{fingerprint(stored.key("master"), settings)}"
    return backtest.backtest_scores(materialize(
        spark, path, lambda: backtest.backtest_forecasts(stored.master(), settings)))


def forecast_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Forecasts with their 80% ranges; the share of later values inside goes to the run log."""
    stored, models = layers(spark, base), models_of(spark, base)
    path = f"{model_store(spark, base).root}-ranges"
    found = materialize(spark, path, lambda: ranges.forecast_ranges(stored.master(), models))
    run_id = training.new_run_id()
    coverage = ranges.range_coverage(found).unpivot(
        "target", ["inside", "below", "above"], "name", "value").select(
        F.lit(run_id).alias("run_id"), "target", F.lit("range").alias("entry"), "name", "value")
    training.append_run_log(coverage, run_log_path(spark), run_id)
    return found


def forecast_error_intervals(spark: SparkSession, base: str) -> DataFrame:
    """How certain the test errors of the models are, and their gain over no change."""
    master, models = master_of(spark, base), models_of(spark, base)
    return intervals.error_intervals(materialize(
        spark, f"{model_store(spark, base).root}-errors", lambda: intervals.zip_errors(
            training.scored_rows(master, models).where(F.col("split") == "test"))))


def percent_target_forecasts(spark: SparkSession, base: str,
                             settings: ForestSettings = DEFAULT_FOREST) -> DataFrame:
    """Forecasts from percent targets beside the level models and no change."""
    master = master_of(spark, base)
    trained = percent.percent_models(master, model_store(spark, base, settings, "percent"), settings)
    return percent.percent_target_forecasts(master, trained, models_of(spark, base, settings))


def forecast_year_ahead(spark: SparkSession, base: str, settings: ForestSettings = DEFAULT_FOREST) -> DataFrame:
    """Every ZIP's home value twelve months ahead, and how such forecasts did for it."""
    return year_ahead.forecast_year_ahead(
        master_of(spark, base), model_store(spark, base, settings, "year_ahead"), settings)


def region_models(spark: SparkSession, base: str, settings: ForestSettings = DEFAULT_FOREST) -> DataFrame:
    """Models trained on each metro alone beside those trained on all regions and no change."""
    metros = regions.zip_regions(read_raw(spark, base, "home_values")).where("level = 'metro'").select(
        "zipcode", F.col("region").alias("metro"))
    return local.region_models(master_of(spark, base), metros, models_of(spark, base, settings),
                               model_store(spark, base, settings, "metros"), settings)


def search_results(spark: SparkSession, base: str, n_candidates: int = 25,
                   seed: int = 42) -> DataFrame:
    """The stored random search of the level targets (run once per input)."""
    key = fingerprint(layers(spark, base).key("master"), n_candidates, seed, tuning.SEARCH_FOREST)
    return materialize(spark, f"{work_dir(spark)}/search/{key}", lambda: tuning.random_search(
        master_of(spark, base), n_candidates=n_candidates, seed=seed))


def random_search(spark: SparkSession, base: str) -> DataFrame:
    return search_results(spark, base)


def tuning_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return tuning.tuning_leaderboard(search_results(spark, base))


def tune_forecast_models(spark: SparkSession, base: str) -> DataFrame:
    """Refit and save the best searched forest per horizon."""
    store = model_store(spark, base, kind="tuned")
    return tuning.tune_forecast_models(master_of(spark, base), search_results(spark, base),
                                       store)


def tune_percent_models(spark: SparkSession, base: str, settings: ForestSettings = DEFAULT_FOREST) -> DataFrame:
    """Whether tuning pays for forecasts of the percent change. The scores of all candidates are stored."""
    master = master_of(spark, base)
    key = fingerprint(layers(spark, base).key("master"), tuning.SEARCH_FOREST)
    search = materialize(spark, f"{work_dir(spark)}/percent_search/{key}", lambda: percent.percent_search(master))
    default = percent.percent_models(master, model_store(spark, base, settings, "percent"), settings)
    return percent.tune_percent_models(master, search, default, model_store(spark, base, settings, "tuned_percent"))


# -- storage jobs ---------------------------------------------------------------------------

def publish_tables(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Declare the twelve tables in the catalog with their keys and fill them from the stored results."""
    stored = layers(spark, base)
    sources = {name: lambda name=name: stored.table(name) for name in
               ["zhvi", "sales", "rent", "mortgage_rates", "unemployment", "median_income", "school_ratings"]}
    sources |= {f"crime_{kind}": lambda kind=kind: stored.crime_table(kind) for kind in ("violent", "property")}
    return Publisher(spark, root or f"{progress_root(spark, base)}/published").publish(
        sources | {"master": stored.master})



def progress_root(spark: SparkSession, base: str) -> str:
    """Where jobs that continue keep their progress: one fixed folder per landing
    folder, so that newly landed files do not start them afresh."""
    return f"{work_dir(spark)}/progress/{fingerprint(base.rstrip('/'))}"


def load_missing_years(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Ingest only the crime years not yet stored, one appended partition per year with rows."""
    stored = layers(spark, base)
    path = store or f"{progress_root(spark, base)}/crime_years"
    crime_payloads = read_raw(spark, base, "crime_payloads")
    years = [r[0] for r in crime_payloads.select("data_year").distinct().collect()]
    bridge = stored.data.agency_zips()

    def build(year_list: list[int]) -> DataFrame:
        return payloads.crime_rows(crime_payloads.where(F.col("data_year").isin(year_list)),
                                   bridge)

    out = append_missing_partitions(spark, path, "year", years, build)
    if out is None:
        return spark.createDataFrame([], PROCESSED_SCHEMAS["crime"])
    return out.select("kind", "zipcode", "agency", F.col("year").cast("int"), "month",
                      "offenses_per_100k", "offenses", "clearances")


def quarantine_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Store every landed record that ingest discards with its reason, and count them."""
    stored = layers(spark, base)
    raw = stored.data.raw
    judged = {
        "market_tracker": rejects.judged_tracker(raw("market_tracker"), raw("zip_geo")),
        "crime_payloads": rejects.judged_crime(raw("crime_payloads"), stored.data.agency_zips()),
        "labor_payloads": rejects.judged_labor(raw("labor_payloads")),
        "census_payloads": rejects.judged_census(raw("census_payloads")),
        "school_ratings": rejects.judged_schools(raw("school_ratings"), raw("campus_directory")),
    }
    quarantine = materialize(spark, f"{stored.root}/quarantine", lambda: rejects.rejected(judged))
    return rejects.count_rejects(judged, quarantine)


def persist_layers(spark: SparkSession, base: str) -> DataFrame:
    """Save the processed layer and master, read them back and compare."""
    from zipcast.plans.persist import persist_and_check

    return persist_and_check(layers(spark, base))


def sql_query(spark: SparkSession, base: str, sql: str | None = None,
              args: dict | None = None) -> DataFrame:
    """Run parameterized SQL over the stored tables that it names (registered as temporary views)."""
    from zipcast.plans.persist import register_views

    if sql is None:
        sql = YEARLY_VALUE_SQL
        args = {"year_start": 2015, "year_end": 2024} if args is None else args
    register_views(layers(spark, base), sql)
    return spark.sql(sql, args=args or {})


# Yearly mean value and months on record per ZIP within a year range.
YEARLY_VALUE_SQL = """
SELECT zipcode, year, avg(zhvi) AS mean_zhvi, count(*) AS months
FROM master
WHERE year BETWEEN :year_start AND :year_end
GROUP BY zipcode, year
ORDER BY zipcode, year
"""


# -- streams ---------------------------------------------------------------------------------

def stream_zip_supply(spark: SparkSession, base: str, landing: str | None = None) -> DataFrame:
    """Maintain ZIP supply from tracker files as they land (all present files here)."""
    root = f"{progress_root(spark, base)}/distinct_zip_supply"
    landing = landing or table_path(base, "market_tracker*")
    return run_zip_supply_stream(spark, landing, read_raw(spark, base, "zip_geo"),
                                 f"{root}/state", f"{root}/checkpoint")


def stream_crime_rows(spark: SparkSession, base: str, landing: str | None = None) -> DataFrame:
    """Maintain crime rows from payload files as they land (all present files here)."""
    stored = layers(spark, base)
    root = f"{progress_root(spark, base)}/crime"
    landing = landing or table_path(base, "crime_payloads*")
    return run_crime_stream(spark, landing, stored.data.agency_zips(), f"{root}/state",
                            f"{root}/checkpoint")
