"""Queries that detect and fill gaps in the hourly table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from wattloom import schemas
from wattloom.functions import periods
from wattloom.functions.energy import null_to_zero
from wattloom.operators import gapfill, rollups, worksheet
from wattloom.operators.gapfill_in_order import allocate_in_order
from wattloom.plans.gapfill import (
    export_drafts,
    export_worksheet,
    fill_gaps,
    upsert_estimates,
)
from wattloom.queries import sql
from wattloom.queries.machines import HOURLY_UTILISATION_SQL
from wattloom.queries.rollups import daily_sql
from wattloom.queries.trial import create_rolled_up_mart, create_trial_mart
from wattloom.schemas import BUCKET_KEY, avg_column_names
from wattloom.session import new_scratch_path
from wattloom.settings import DEFAULTS
from wattloom.sources.datasets import read_table
from wattloom.sources.mart import DAILY, HOURLY

# The worksheet has no column for the habit day (the reference day), so the caller chooses one.
# The default is a typical Tuesday.
WORKSHEET_HABIT_DAY = date(2023, 10, 17)


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return gapfill.parse_requests(read_table(spark, data_dir, "fill_requests"))


def gap_fill_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the energy that would be allocated to each missing hour, without writing anything."""
    allocation = gapfill.allocate(
        _read_requests(spark, data_dir), read_table(spark, data_dir, "hourly_history")
    )
    return allocation.drop("habit_start")


def gap_fill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation status and the hours and energy it would fill or skip."""
    return gapfill.summarise_requests(
        _read_requests(spark, data_dir), read_table(spark, data_dir, "hourly_history")
    )


def gap_fill_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours filled when requests are applied sequentially, so later ones can use earlier estimates."""
    allocation = allocate_in_order(
        _read_requests(spark, data_dir), read_table(spark, data_dir, "hourly_history")
    )
    return allocation.select(*BUCKET_KEY, "request_id", col("kwh").alias("impep_delta"))


def gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the estimates into the hourly table and return them as stored. Other rows are unchanged."""
    mart = create_trial_mart(spark, data_dir, "hourly_history")
    fill_result = upsert_estimates(_read_requests(spark, data_dir), mart)
    return mart.read(HOURLY).join(fill_result.estimates, list(BUCKET_KEY), "left_semi")


def gap_fill_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gap-fill job on a mart with existing daily and monthly rollups, and return the full daily table."""
    mart = create_rolled_up_mart(spark, data_dir)
    fill_gaps(_read_requests(spark, data_dir), mart)
    return mart.read(DAILY)


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the meter-days with missing off-peak hours and export them as a CSV worksheet."""
    return export_worksheet(
        read_table(spark, data_dir, "hourly_history"),
        new_scratch_path(spark, "worksheet"),
    )


def choose_habit_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best habit day for each meter and weekday."""
    return gapfill.suggest_habit_days(read_table(spark, data_dir, "hourly_history"))


def habit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours and energy shares that each request would copy from its habit day."""
    return gapfill.build_habit_profiles(
        _read_requests(spark, data_dir), read_table(spark, data_dir, "hourly_history")
    )


def habit_fill_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare allocation error per meter: the profile of the same weekday a week earlier versus an even split."""
    return gapfill.backtest_habit_fill(read_table(spark, data_dir, "hourly_history"))


def draft_fill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft a request (hours, estimated energy, habit day) for each day a machine ran without recorded energy."""
    hourly = read_table(spark, data_dir, "hourly_history")
    sessions = read_table(spark, data_dir, "runtime_history")
    return export_drafts(hourly, sessions, new_scratch_path(spark, "drafts"))


def worksheet_gap_fill(
    spark: SparkSession, data_dir: str, habit_day: date = WORKSHEET_HABIT_DAY
) -> DataFrame:
    """Fill the gaps entered in the worksheet, and return each day's off-peak energy before and after."""
    mart = create_trial_mart(spark, data_dir, "hourly_history")
    amounts = worksheet.aggregate_entered_amounts(
        read_table(spark, data_dir, "gap_worksheet"), habit_day
    )
    fill_result = fill_gaps(worksheet.to_fill_requests(amounts), mart)

    join_keys = ["meter_id", "fill_day"]
    meter_day_columns = (
        "meter_id",
        periods.local_date("bucket_start", DEFAULTS.zone).alias("fill_day"),
    )
    off_peak_kwh = col("impep_lwbp_kwh")
    daily_before = rollups.daily_rollup(read_table(spark, data_dir, "hourly_history"))
    return (
        amounts.join(
            fill_result.estimates.groupBy(*meter_day_columns).count(), join_keys, "left"
        )
        .join(
            daily_before.select(*meter_day_columns, off_peak_kwh.alias("before")),
            join_keys,
            "left",
        )
        .join(
            mart.read(DAILY).select(*meter_day_columns, off_peak_kwh.alias("after")),
            join_keys,
            "left",
        )
        .select(
            *join_keys,
            col("total_kwh").alias("requested_kwh"),
            null_to_zero("count").cast("int").alias("hours_filled"),
            null_to_zero("before").alias("lwbp_kwh_before"),
            null_to_zero(coalesce("after", "before")).alias("lwbp_kwh_after"),
        )
    )


def _date_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({expr} AS DATE) END"


_IN_TEMPLATE = (
    f"tariff_band = 'LWBP' AND impep_delta > 0 AND {sql.hour_of('bucket_start')} < 18"
)

_ALLOCATION_CTES = f"""
    entries AS (
        SELECT DISTINCT request_id, {_date_sql("entry")} AS day
        FROM (SELECT request_id, trim(unnest(string_split(day_list, ',')), ' ') AS entry FROM fill_requests)
        WHERE entry <> ''),
    requests AS (
        SELECT r.*, coalesce(has_bad_date, false) AS bad_date,
            CASE WHEN NOT has_bad_date THEN dates ELSE 0 END AS day_count
        FROM fill_requests r LEFT JOIN (
            SELECT request_id, bool_or(day IS NULL) AS has_bad_date, count(*) AS dates FROM entries GROUP BY 1
        ) USING (request_id)),
    template AS (
        SELECT request_id, r.meter_id, total_kwh / day_count AS quota, {sql.hour_of("bucket_start")} AS hour,
            bucket_start AS habit_start, impep_delta AS habit_kwh
        FROM requests r JOIN hourly_history h ON h.meter_id = r.meter_id AND {sql.date_of("bucket_start")} = habit_day
        WHERE day_count > 0 AND {_IN_TEMPLATE} AND hour >= coalesce(from_hour, 0) AND hour < coalesce(until_hour, 24)),
    won AS (
        FROM (SELECT *, {sql.at_hour("day", "hour")} AS bucket_start FROM template JOIN entries USING (request_id))
        ANTI JOIN (FROM hourly_history WHERE impep_delta IS NOT NULL) USING (bucket_start, meter_id)
        QUALIFY request_id = min(request_id) OVER (PARTITION BY bucket_start, meter_id)),
    shares AS (
        SELECT *, round(quota * habit_kwh / sum(habit_kwh) OVER (PARTITION BY request_id, day) + 1e-9, 4) AS share
        FROM won),
    allocation AS (
        SELECT *, CASE WHEN hour < max(hour) OVER one_day THEN share
            ELSE round(quota - (sum(share) OVER one_day - share) + 1e-9, 4) END AS kwh
        FROM shares WINDOW one_day AS (PARTITION BY request_id, day))"""

ALLOCATION_SQL = f"WITH {_ALLOCATION_CTES} SELECT bucket_start, meter_id, request_id, habit_kwh, kwh FROM allocation"

REQUEST_SUMMARY_SQL = f"""
    WITH {_ALLOCATION_CTES},
    counted AS (
        SELECT r.*, (SELECT count(*) FROM template t WHERE t.request_id = r.request_id) AS hours,
            (SELECT count(*) FROM won w WHERE w.request_id = r.request_id) AS filled,
            (SELECT count(DISTINCT day) FROM won w WHERE w.request_id = r.request_id) AS days_won
        FROM requests r)
    SELECT request_id,
        CASE WHEN bad_date THEN 'bad_date' WHEN day_count = 0 THEN 'no_days' WHEN hours = 0 THEN 'no_template'
            ELSE 'ok' END AS status,
        CAST(day_count AS INTEGER) AS day_count, CAST(hours AS INTEGER) AS template_hours,
        CAST(filled AS INTEGER) AS hours_filled, CAST(day_count * hours - filled AS INTEGER) AS hours_skipped,
        CASE WHEN status = 'ok' THEN days_won * round(total_kwh / day_count + 1e-9, 4) ELSE 0 END AS kwh_placed,
        CASE WHEN status = 'ok' THEN total_kwh * (1 - days_won / day_count) ELSE total_kwh END AS kwh_unplaced
    FROM counted"""

_SCALED_COLUMNS = [
    *avg_column_names(
        schemas.CURRENTS + schemas.ACTIVE_POWERS + schemas.REACTIVE_POWERS
    ),
    *schemas.MAX_COLUMNS,
]
ESTIMATED_HOURS_SQL = f"""
    WITH {_ALLOCATION_CTES}
    SELECT {sql.format_each("{0}", schemas.BUCKETS.names)} FROM (
        SELECT h.* REPLACE (
            a.bucket_start AS bucket_start, coalesce(nullif(device_type, ''), 'energy') AS device_type,
            0 AS sample_count, 'LWBP' AS tariff_band, {sql.format_each("{0} * (kwh / habit_kwh) AS {0}", _SCALED_COLUMNS)},
            {sql.format_each("CASE WHEN {0} <= 0 OR {0} > 1 THEN 0.95 ELSE {0} END AS {0}", avg_column_names(schemas.POWER_FACTORS))},
            CASE WHEN frequency_avg NOT BETWEEN 49 AND 51 THEN 50 ELSE frequency_avg END AS frequency_avg,
            kwh AS impep_delta, {sql.format_each("CAST(0 AS DOUBLE) AS {0}_delta", schemas.COUNTERS[1:])},
            false AS counter_reset)
        FROM allocation a JOIN hourly_history h ON h.meter_id = a.meter_id AND h.bucket_start = a.habit_start)"""

FILLED_DAYS_SQL = f"""
    WITH estimates AS ({ESTIMATED_HOURS_SQL}),
    merged AS (FROM estimates UNION ALL BY NAME FROM hourly_history ANTI JOIN estimates USING (bucket_start, meter_id))
    {daily_sql("merged", "(FROM merged WHERE false)")}"""

MISSING_HOURS_SQL = f"""
    WITH meters AS (
        SELECT meter_id, max(device_type) AS device_type, min({sql.date_of("bucket_start")}) AS first_day,
            max({sql.date_of("bucket_start")}) AS last_day
        FROM hourly_history GROUP BY 1),
    days AS (SELECT *, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS tanggal
        FROM meters),
    hours AS (SELECT *, unnest(range(18) || [22, 23]) AS hour FROM days)
    SELECT tanggal, meter_id, device_type, string_agg(hour, ',' ORDER BY hour) AS jam_kosong,
        CAST(count(*) AS INTEGER) AS missing_count
    FROM (SELECT *, {sql.at_hour("tanggal", "hour")} AS bucket_start FROM hours)
    ANTI JOIN (FROM hourly_history WHERE impep_delta IS NOT NULL) USING (bucket_start, meter_id)
    GROUP BY 1, 2, 3"""

HABIT_DAYS_SQL = f"""
    SELECT meter_id, CAST(isodow(habit_day) AS INTEGER) AS weekday, habit_day, template_hours, template_kwh,
        CAST(count(*) OVER (PARTITION BY meter_id, weekday) AS INTEGER) AS candidate_days
    FROM (
        SELECT meter_id, {sql.date_of("bucket_start")} AS habit_day, CAST(count(*) AS INTEGER) AS template_hours,
            sum(impep_delta) AS template_kwh
        FROM hourly_history WHERE {_IN_TEMPLATE} AND {sql.IS_MEASURED} GROUP BY 1, 2)
    QUALIFY row_number() OVER (PARTITION BY meter_id, weekday ORDER BY template_hours DESC, habit_day DESC) = 1"""

HABIT_PROFILES_SQL = f"""
    WITH {_ALLOCATION_CTES}
    SELECT request_id, r.meter_id, habit_day, {sql.hour_of("bucket_start")} AS hour, impep_delta AS habit_kwh,
        habit_kwh / sum(habit_kwh) OVER (PARTITION BY request_id) AS share,
        CASE WHEN bad_date THEN 'bad_date' WHEN day_count = 0 THEN 'no_days' ELSE 'ok' END AS status
    FROM requests r JOIN hourly_history h ON h.meter_id = r.meter_id AND {sql.date_of("bucket_start")} = habit_day
    WHERE {_IN_TEMPLATE} AND hour >= coalesce(from_hour, 0) AND hour < coalesce(until_hour, 24)"""

HABIT_BACKTEST_SQL = f"""
    WITH measured AS (FROM hourly_history WHERE {sql.IS_MEASURED}),
    guesses AS (
        SELECT t.meter_id, {sql.date_of("t.bucket_start")} AS day, t.impep_delta AS actual,
            sum(actual) OVER one_day * h.impep_delta / sum(h.impep_delta) OVER one_day AS by_habit,
            avg(actual) OVER one_day AS evenly
        FROM measured t JOIN (FROM measured WHERE {_IN_TEMPLATE}) h
            ON h.meter_id = t.meter_id AND h.bucket_start = t.bucket_start - INTERVAL 168 HOUR
        WINDOW one_day AS (PARTITION BY t.meter_id, day))
    SELECT meter_id, count(DISTINCT day) AS days_tested, count(*) AS hours_tested, sum(actual) AS kwh,
        sum(abs(by_habit - actual)) AS habit_error_kwh, sum(abs(evenly - actual)) AS even_error_kwh
    FROM guesses GROUP BY 1"""

WORKSHEET_AMOUNTS_SQL = f"""
    SELECT meter_id, fill_day, max(CAST(amount AS DOUBLE)) AS total_kwh, count(*) AS entries,
        DATE '{WORKSHEET_HABIT_DAY}' AS habit_day
    FROM (
        SELECT trim(meter_id, ' ') AS meter_id, {_date_sql("trim(tanggal, ' ')")} AS fill_day,
            trim(kwh_lwbp, ' ') AS amount
        FROM gap_worksheet)
    WHERE meter_id <> '' AND fill_day IS NOT NULL AND regexp_full_match(amount, '[0-9]+([.][0-9]+)?')
    GROUP BY 1, 2"""

WORKSHEET_FILL_SQL = f"""
    WITH stored AS (
        SELECT *, {sql.date_of("bucket_start")} AS day, {sql.hour_of("bucket_start")} AS hour FROM hourly_history)
    SELECT *, lwbp_kwh_before + CASE WHEN hours_filled > 0 THEN round(requested_kwh + 1e-9, 4) ELSE 0 END
        AS lwbp_kwh_after
    FROM (
        SELECT meter_id, fill_day, total_kwh AS requested_kwh,
            (SELECT CAST(count(*) AS INTEGER) FROM (
                SELECT hour FROM stored s WHERE s.meter_id = w.meter_id AND day = habit_day AND {_IN_TEMPLATE}
                EXCEPT
                SELECT hour FROM stored s WHERE s.meter_id = w.meter_id AND day = fill_day AND impep_delta IS NOT NULL)
            ) AS hours_filled,
            (SELECT coalesce(sum(impep_delta), 0) FROM stored s
                WHERE s.meter_id = w.meter_id AND day = fill_day AND tariff_band = 'LWBP') AS lwbp_kwh_before
        FROM ({WORKSHEET_AMOUNTS_SQL}) w)"""

DRAFTED_REQUESTS_SQL = f"""
    WITH running AS (
        SELECT u.meter_id, {sql.date_of("hour_start")} AS day, {sql.hour_of("hour_start")} AS hour, running_seconds,
            impep_delta, h.tariff_band = 'LWBP' AND impep_delta > 0 AND {sql.IS_MEASURED} AS usable
        FROM ({HOURLY_UTILISATION_SQL}) u
        LEFT JOIN hourly_history h ON h.meter_id = u.meter_id AND bucket_start = hour_start WHERE hour < 18),
    missing AS (SELECT meter_id, day AS fill_day, hour, running_seconds FROM running WHERE impep_delta IS NULL),
    rates AS (SELECT meter_id, sum(impep_delta) / sum(running_seconds) AS rate FROM running WHERE usable GROUP BY 1),
    habits AS (
        SELECT meter_id, fill_day, day AS habit_day FROM missing JOIN running USING (meter_id, hour)
        WHERE usable GROUP BY 1, 2, 3 QUALIFY row_number() OVER (
            PARTITION BY meter_id, fill_day ORDER BY count(*) DESC, abs(day - fill_day), day) = 1)
    SELECT gaps.*, running_seconds * rate AS total_kwh, habit_day FROM (
        SELECT meter_id, fill_day, CAST(count(*) AS INTEGER) AS missing_hours, sum(running_seconds) AS running_seconds,
            min(hour) AS from_hour, max(hour) + 1 AS until_hour
        FROM missing GROUP BY 1, 2) gaps
    LEFT JOIN rates USING (meter_id) LEFT JOIN habits USING (meter_id, fill_day)"""
