"""What analysts ask of the marts: panels without holes, spending forecasts, series that go together.

All start from the marts as rebuilt from the landed extracts. Infinite values
count as unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelyard.plans.rebuild import MART_REBUILD_SQL, REBUILT_LONG_SQL, mart_rebuild_from_landed, rebuilt_long_mart

#: Years are counted from here in fits, which keeps sums of squares small.
ORIGIN = 2000


def finite(value: Column) -> Column:
    return F.when(F.abs(value) < float("inf"), value)


def fill_years(long: DataFrame) -> DataFrame:
    """Each country's series yearly from its first to its last known value; years between lie on a straight line."""
    order = Window.partitionBy("country", "indicator").orderBy("year")
    known = long.withColumn("value", finite(F.col("value"))).where("value is not null").select(
        "country", "indicator", "year", "value", F.lead("year").over(order).alias("_year"), F.lead("value").over(order).alias("_value"))
    rows = known.withColumnRenamed("year", "_from").withColumn("year", F.explode(F.sequence("_from", F.coalesce(F.col("_year") - 1, F.col("_from")))))
    share = (F.col("year") - F.col("_from")) / (F.col("_year") - F.col("_from"))
    filled = F.col("year") != F.col("_from")
    return rows.select("country", "indicator", "year",
                       F.when(filled, F.col("value") * (1 - share) + F.col("_value") * share).otherwise(F.col("value")).alias("value"),
                       filled.alias("filled"))


def complete_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every series of the rebuilt long mart without holes, filled years marked."""
    return fill_years(rebuilt_long_mart(spark, base_dir))


def spending_forecast(wide: DataFrame, population: str, per_person: str, years: int = 5) -> DataFrame:
    """Spending in the years after the last known one, if population and spending per person keep to their lines.

    The lines are least-squares fits over the years in which each measure is
    known; countries with fewer than two such years of either have no forecast.
    """
    since = (F.col("year") - ORIGIN).cast("double")
    measures = {"population": finite(F.col(population)), "spend_per_person_usd_ppp": finite(F.col(per_person))}
    fits = wide.groupBy("iso3", "country_name").agg(
        F.max(F.when(measures["spend_per_person_usd_ppp"].isNotNull(), F.col("year"))).alias("_last"),
        *(f for name, value in measures.items() for f in (
            F.count(value).alias(f"_n_{name}"), F.regr_slope(value, since).alias(f"_slope_{name}"),
            F.regr_intercept(value, since).alias(f"_start_{name}"))))
    ahead = fits.where(" and ".join(f"_n_{name} >= 2" for name in measures)).withColumn(
        "year", F.explode(F.sequence(F.col("_last") + 1, F.col("_last") + years)))
    lines = ahead.select("iso3", "country_name", "year", *((F.col(f"_start_{name}") + F.col(f"_slope_{name}") * since).alias(name) for name in measures))
    return lines.withColumn("spend_usd_ppp", F.col("population") * F.col("spend_per_person_usd_ppp"))


def pharma_budget_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each country's pharmaceutical spending projected five years ahead, the baseline of a budget impact analysis."""
    return spending_forecast(mart_rebuild_from_landed(spark, base_dir), "population_count", "pharma_spend_per_person_usd_ppp")


def correlations(long: DataFrame) -> DataFrame:
    """Pearson's correlation of every two indicators over the countries and years that have both.

    A country and year hold one row per series, so the join grows with the
    number of series, not with how many facts were landed.
    """
    known = long.withColumn("value", finite(F.col("value"))).where("value is not null")
    largest = F.max(F.abs("value")).over(Window.partitionBy("indicator"))  # one row per country and year
    scaled = known.select("country", "year", "indicator", (F.col("value") / F.nullif(largest, F.lit(0.0))).alias("value")).na.fill(0.0)
    a = scaled.select("country", "year", F.col("indicator").alias("indicator_a"), F.col("value").alias("a"))
    b = scaled.select("country", "year", F.col("indicator").alias("indicator_b"), F.col("value").alias("b"))
    pairs = a.join(b, ["country", "year"]).where("indicator_a < indicator_b").groupBy("indicator_a", "indicator_b")

    def varies(c: str) -> Column:
        return F.max(c) - F.min(c) > 1e-9 * F.max(F.abs(c))

    spread = F.nullif(F.stddev_pop("a") * F.stddev_pop("b"), F.lit(0.0))
    return pairs.agg(F.count("*").alias("observations"), F.when(varies("a") & varies("b"), F.covar_pop("a", "b") / spread).alias("correlation"))


def series_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which health, spending and economic series of the rebuilt long mart go together."""
    return correlations(rebuilt_long_mart(spark, base_dir))


# -- reference SQL (DuckDB dialect) over the same tables ----------------------

_KNOWN_SQL = f"SELECT * FROM ({REBUILT_LONG_SQL}) m WHERE isfinite(value)"

COMPLETE_PANEL_SQL = f"""
WITH k AS ({_KNOWN_SQL}),
y AS (SELECT country, indicator, CAST(unnest(years) AS INTEGER) AS year
      FROM (SELECT country, indicator, generate_series(min(year), max(year)) AS years FROM k GROUP BY country, indicator) r),
n AS (SELECT y.*, k.value, max(CASE WHEN k.value IS NOT NULL THEN year END) OVER (w ROWS UNBOUNDED PRECEDING) AS y0,
        min(CASE WHEN k.value IS NOT NULL THEN year END) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS y1
      FROM y LEFT JOIN k USING (country, indicator, year) WINDOW w AS (PARTITION BY country, indicator ORDER BY year))
SELECT n.country, n.indicator, n.year,
  CASE WHEN y0 = y1 THEN a.value ELSE a.value + (b.value - a.value) * (n.year - y0) / (y1 - y0) END AS value, y0 <> y1 AS filled
FROM n JOIN k a ON a.country = n.country AND a.indicator = n.indicator AND a.year = y0
JOIN k b ON b.country = n.country AND b.indicator = n.indicator AND b.year = y1
"""

PHARMA_BUDGET_FORECAST_SQL = f"""
WITH w AS ({MART_REBUILD_SQL}),
p AS (SELECT iso3, count(*) AS n, avg(year) AS x, avg(population_count) AS y, regr_slope(population_count, year - 2000) AS m
      FROM w WHERE isfinite(population_count) GROUP BY iso3),
s AS (SELECT iso3, country_name, count(*) AS n, max(year) AS last, avg(year) AS x, avg(pharma_spend_per_person_usd_ppp) AS y,
        regr_slope(pharma_spend_per_person_usd_ppp, year - 2000) AS m
      FROM w WHERE isfinite(pharma_spend_per_person_usd_ppp) GROUP BY iso3, country_name),
f AS (SELECT s.iso3, country_name, CAST(last + i AS INTEGER) AS year, p.y + p.m * (last + i - p.x) AS population,
        s.y + s.m * (last + i - s.x) AS spend_per_person_usd_ppp
      FROM s JOIN p USING (iso3), range(1, 6) r(i) WHERE s.n >= 2 AND p.n >= 2)
SELECT *, population * spend_per_person_usd_ppp AS spend_usd_ppp FROM f
"""

SERIES_CORRELATIONS_SQL = f"""
WITH k AS ({_KNOWN_SQL})
SELECT a.indicator AS indicator_a, b.indicator AS indicator_b, count(*) AS observations,
  CASE WHEN max(a.value) - min(a.value) > 1e-9 * max(abs(a.value)) AND max(b.value) - min(b.value) > 1e-9 * max(abs(b.value))
       THEN corr(a.value, b.value) END AS correlation
FROM k a JOIN k b ON a.country = b.country AND a.year = b.year AND a.indicator < b.indicator GROUP BY ALL
"""
