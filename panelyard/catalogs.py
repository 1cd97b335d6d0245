"""Default parameters: key columns, source priority and the stock catalogs.

Every operator takes these as arguments; the values here are only defaults.
The stock catalogs describe the public services the jobs were designed for:
European countries, the series of WHO, World Bank and OECD, and the twelve
wide-mart measures. ``series_catalog`` and ``country_catalog`` give them as
tables to request and refresh with. Jobs over stored tables read the country
list and the indicator catalog from those tables instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyard.schemas import COUNTRY_LIST, INDICATOR_CATALOG

KEY = ("country", "year", "indicator")

# Source priority, best first; sources not listed rank after these, by name.
SOURCE_PRIORITY = ("sdmx", "worldbank", "who")

# Default lower year bound of the marts (inclusive).
YEAR_MIN = 1990

# First years requested by dataset; the others are asked for all years.
FIRST_YEARS = {"wdi": 1960, "sha": 2015, "body_weight": 2010}

# Column aliases of WHO tables, tried in order for each target column.
WHO_ALIASES = {
    "country": ("country", "SpatialDim", "SpatialDimKey"),
    "year": ("year", "TimeDim", "TimeDimKey"),
    "value": ("value", "NumericValue", "Value"),
    "indicator": ("indicator", "Indicator", "IndicatorCode"),
}

# Stock country list of the public services: ISO3 code and display name.
STOCK_COUNTRIES = (
    ("ALB", "Albania"), ("AND", "Andorra"), ("ARM", "Armenia"), ("AUT", "Austria"),
    ("AZE", "Azerbaijan"), ("BEL", "Belgium"), ("BLR", "Belarus"), ("BIH", "Bosnia and Herzegovina"),
    ("BGR", "Bulgaria"), ("HRV", "Croatia"), ("CYP", "Cyprus"), ("CZE", "Czechia"),
    ("DNK", "Denmark"), ("EST", "Estonia"), ("FIN", "Finland"), ("FRA", "France"),
    ("GEO", "Georgia"), ("DEU", "Germany"), ("GRC", "Greece"), ("HUN", "Hungary"),
    ("ISL", "Iceland"), ("IRL", "Ireland"), ("ITA", "Italy"), ("LVA", "Latvia"),
    ("LTU", "Lithuania"), ("LUX", "Luxembourg"), ("MLT", "Malta"), ("MCO", "Monaco"),
    ("MNE", "Montenegro"), ("NLD", "Netherlands"), ("MKD", "North Macedonia"), ("NOR", "Norway"),
    ("POL", "Poland"), ("PRT", "Portugal"), ("MDA", "Republic of Moldova"), ("ROU", "Romania"),
    ("RUS", "Russian Federation"), ("SMR", "San Marino"), ("SRB", "Serbia"), ("SVK", "Slovakia"),
    ("SVN", "Slovenia"), ("ESP", "Spain"), ("SWE", "Sweden"), ("CHE", "Switzerland"),
    ("TUR", "Türkiye"), ("UKR", "Ukraine"), ("GBR", "United Kingdom"),
)

# WHO GHO series: indicator and code.
WHO_SERIES = (
    ("obesity_adults", "NCD_BMI_30A"), ("overweight_adults", "NCD_BMI_25A"), ("body_mass_index_mean", "NCD_BMI_MEAN"),
    ("diabetes_adults", "NCD_DIABETES_PREVALENCE_AGESTD"), ("blood_glucose_raised", "NCD_GLUC_04"),
    ("blood_glucose_mean", "NCD_GLUC_01"), ("inactive_adults", "NCD_PAA"), ("health_spend_gdp_share", "GHED_CHEGDP_SHA2011"),
    ("out_of_pocket_share", "GHED_OOPSCHE_SHA2011"),
)

# World Bank series: indicator and code.
WORLDBANK_SERIES = (
    ("population", "SP.POP.TOTL"), ("rural_share", "SP.RUR.TOTL.ZS"), ("working_age_share", "SP.POP.1564.TO.ZS"),
    ("older_share", "SP.POP.65UP.TO.ZS"), ("life_expectancy_total", "SP.DYN.LE00.IN"), ("life_expectancy_women", "SP.DYN.LE00.FE.IN"),
    ("life_expectancy_men", "SP.DYN.LE00.MA.IN"), ("deaths_under_5", "SH.DYN.MORT"), ("malnourished_under_5", "SH.STA.MALN.ZS"),
    ("diabetes_prevalence_20_79", "SH.STA.DIAB.ZS"), ("overweight_under_5", "SH.STA.OWGH.ZS"), ("gdp", "NY.GDP.MKTP.CD"),
    ("gdp_per_capita_usd", "NY.GDP.PCAP.CD"), ("health_expenditure_pct_gdp", "SH.XPD.CHEX.GD.ZS"),
    ("health_expenditure_per_capita_usd", "SH.XPD.CHEX.PC.CD"), ("gini", "SI.POV.GINI"), ("poor_share", "SI.POV.LMIC.GP"),
    ("literate_adults", "SE.ADT.LITR.ZS"), ("unemployed_share", "SL.UEM.TOTL.ZS"),
)

# OECD health accounts: the codes of a kind of spending, tried in this order, as the service has changed them over time.
SPENDING_CODES = {"health": ("_T",), "pharma": ("HC51", "HC5_1", "HC.5.1"), "hospital": ("HC3", "HC.3"), "prevention": ("HC6", "HC.6")}
# Unit codes by what a series is measured in.
SPENDING_UNITS = {"pct_gdp": "PT_B1GQ", "pct_total": "PT_EXP_HLTH", "per_capita_usd_ppp": "USD_PPP_PS",
                  "per_capita_eur_ppp": "EUR_PPP_PS"}
# Health-account series; the indicator is ``<kind>_expenditure_<unit>``.
SPENDING_SERIES = (
    ("health", "pct_gdp"), ("health", "per_capita_eur_ppp"), ("pharma", "per_capita_usd_ppp"), ("pharma", "pct_total"),
    ("pharma", "pct_gdp"), ("hospital", "pct_total"), ("hospital", "per_capita_usd_ppp"), ("hospital", "pct_gdp"),
    ("prevention", "pct_total"),
)
# OECD cubes requested whole: their dataset and the label codes asked for. Their indicators are named when decoded.
LABELLED_CUBES = (("body_weight", ("MSRD", "SR")), ("ptr", ("AW67", "_Z")))

# Stock wide-mart measures, in column order.
STOCK_WIDE_MEASURES = (
    "population", "life_expectancy_total", "diabetes_prevalence_20_79", "gdp_per_capita_usd",
    "health_expenditure_pct_gdp", "health_expenditure_per_capita_usd", "pharma_expenditure_pct_total",
    "pharma_expenditure_per_capita_usd_ppp", "hospital_expenditure_pct_total",
    "prevention_expenditure_pct_total", "obesity_adults", "overweight_adults",
)


def series_catalog(spark: SparkSession, measures: Sequence[str] = STOCK_WIDE_MEASURES) -> DataFrame:
    """Every series of the three services in the form of an indicator catalog, ready to be requested.

    ``measures`` become the columns of the wide mart, in this order. Two services
    may share an indicator; the source priority then chooses between them.
    """
    rows = [("who", "gho", code, name, None, None) for name, code in WHO_SERIES]
    rows += [("worldbank", "wdi", code, name, None, None) for name, code in WORLDBANK_SERIES]
    rows += [("sdmx", "sha", SPENDING_UNITS[unit], f"{kind}_expenditure_{unit}", SPENDING_UNITS[unit], list(SPENDING_CODES[kind]))
             for kind, unit in SPENDING_SERIES]
    rows += [("sdmx", dataset, dataset, dataset, None, list(labels)) for dataset, labels in LABELLED_CUBES]
    place = {m: i + 1 for i, m in enumerate(measures)}
    return spark.createDataFrame(
        [(i + 1, source, dataset, code, name, unit, categories, FIRST_YEARS.get(dataset), place.get(name))
         for i, (source, dataset, code, name, unit, categories) in enumerate(rows)], INDICATOR_CATALOG)


def country_catalog(spark: SparkSession) -> DataFrame:
    """The stock country list as a table."""
    return spark.createDataFrame([(iso3, name, None) for iso3, name in STOCK_COUNTRIES], COUNTRY_LIST)


def wide_measures(indicator_catalog: DataFrame) -> list[str]:
    """The wide-mart measures named in a catalog, in ``wide_position`` order.

    The catalog is a bounded control table (one row per requested series), so
    reading its dozen listed names to the driver is metadata, not data.
    """
    rows = (
        indicator_catalog.where(F.col("wide_position").isNotNull())
        .groupBy("wide_position").agg(F.min("indicator").alias("indicator"))
        .orderBy("wide_position")
        .collect()
    )
    return [r["indicator"] for r in rows]
