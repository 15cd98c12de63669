"""Sales dashboard jobs over the ``game_sales`` fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planforge.operators import reports, sketches
from planforge.schema import MEASURE, SALES_COLUMNS
from planforge.session import run_dir
from planforge.sources.csv_files import read_csv_files
from planforge.sources.store import TableStore
from planforge.sources.tables import read_table
from planforge.functions.text import strip_ws
from planforge.plans.sql_text import sql_strip, sql_whole_number


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_sales")


def typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.type_sales(raw_sales(spark, data_dir))


def sales_load_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed sales table (upper-case names, integer YEAR) and read it back."""
    store = TableStore(spark, run_dir(spark, "sales_load_typed"))
    return store.replace("sales", typed_sales(spark, data_dir))


def load_sales_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sales CSV files in ``folder`` into the typed sales table; read it back.

    Each file is read by its own header.  Empty and 'N/A' cells, and numbers
    that can't be read, are NULL; other text stays as written.
    """
    text = read_csv_files(spark, folder, SALES_COLUMNS)
    filled = text.select(*[F.when(F.col(c) != "N/A", F.col(c)).alias(c) for c in SALES_COLUMNS])
    numbers = {"RANK": F.col("RANK").try_cast("bigint"), **{c: F.col(c).try_cast(MEASURE) for c in SALES_COLUMNS[6:]}}
    store = TableStore(spark, run_dir(spark, "sales_csv_load"))
    return store.replace("sales", reports.type_sales(filled.withColumns(numbers)))


def sales_totals(spark: SparkSession, data_dir: str, genre: str = reports.ALL,
                 platform: str = reports.ALL) -> DataFrame:
    """NA, EU, JP and global sales totals, optionally for one genre and platform."""
    df = reports.filter_dimensions(raw_sales(spark, data_dir), GENRE=genre, PLATFORM=platform)
    return reports.sales_totals(df)


def sales_totals_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four totals as dollar text."""
    return reports.formatted_totals(raw_sales(spark, data_dir))


def sales_yearly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global sales per release year, NULL year last."""
    per_year = reports.sums_by_parsed_year(raw_sales(spark, data_dir), [], ["GLOBAL_SALES"])
    return per_year.orderBy(F.asc_nulls_last("YEAR"))


def sales_regional_trend(spark: SparkSession, data_dir: str, genre: str = reports.ALL,
                         platform: str = reports.ALL) -> DataFrame:
    """Regional sales per year over the latest eleven years, long form."""
    df = reports.filter_dimensions(raw_sales(spark, data_dir), GENRE=genre, PLATFORM=platform)
    return reports.regional_trend(df, raw_year=True)


def sales_publisher_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global sales per publisher, whatever the case and outer spaces of its name."""
    publisher = F.lower(strip_ws("PUBLISHER")).alias("PUBLISHER")
    return raw_sales(spark, data_dir).groupBy(publisher).agg(F.sum("GLOBAL_SALES").alias("GLOBAL_SALES"))


def sales_top_titles(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """The best-selling titles of each region and worldwide, over all platforms and years."""
    return reports.top_titles(raw_sales(spark, data_dir), places)


def sales_latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_parsed_year(raw_sales(spark, data_dir))


def sales_trailing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the latest year and the ten before it."""
    return reports.trailing_years(typed_sales(spark, data_dir))


def sales_unparsed_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unparsed_years(raw_sales(spark, data_dir))


def sales_totals_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals for every (platform, genre) filter choice, 'All' included."""
    return reports.totals_by_filter(raw_sales(spark, data_dir))


def sales_regional_trend_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.regional_trend_by(raw_sales(spark, data_dir), "PLATFORM", raw_year=True)


def sales_yearly_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sums_by_parsed_year(raw_sales(spark, data_dir), ["GENRE"], ["GLOBAL_SALES"])


def sales_distinct_titles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct titles (trimmed names) per platform."""
    df = raw_sales(spark, data_dir).where(F.col("PLATFORM").isNotNull())
    return sketches.approx_distinct(df, ["PLATFORM"], strip_ws("NAME"), "APPROX_TITLES")


def sales_global_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate P50, P90 and P99 of global sales per release year."""
    df = typed_sales(spark, data_dir).where(F.col("YEAR").isNotNull())
    return sketches.approx_quantiles(
        df, ["YEAR"], "GLOBAL_SALES", {"P50": 0.5, "P90": 0.9, "P99": 0.99}
    )


# Reference SQL (DuckDB dialect, over the stored tables) stating what some of
# the jobs above return; the tests compare the jobs with it.
_YEAR_SQL = sql_whole_number("year")

SALES_TOTALS_SQL = """
SELECT SUM(na_sales) AS NA_SALES, SUM(eu_sales) AS EU_SALES,
       SUM(jp_sales) AS JP_SALES, SUM(global_sales) AS GLOBAL_SALES
FROM game_sales
"""

SALES_TOTALS_FORMATTED_SQL = """
SELECT '$' || format('{:,.2f}', SUM(na_sales)) AS NA_SALES, '$' || format('{:,.2f}', SUM(eu_sales)) AS EU_SALES,
       '$' || format('{:,.2f}', SUM(jp_sales)) AS JP_SALES, '$' || format('{:,.2f}', SUM(global_sales)) AS GLOBAL_SALES
FROM game_sales
"""

SALES_YEARLY_SERIES_SQL = f"""
SELECT {_YEAR_SQL} AS YEAR, SUM(global_sales) AS GLOBAL_SALES
FROM game_sales GROUP BY 1 ORDER BY 1 NULLS LAST
"""

SALES_LATEST_YEAR_SQL = f"SELECT MAX({_YEAR_SQL}) AS LATEST_YEAR FROM game_sales"

SALES_REGIONAL_TREND_SQL = f"""
WITH t AS (SELECT {_YEAR_SQL} AS y, * FROM game_sales),
     k AS (SELECT * FROM t WHERE y >= (SELECT MAX(y) FROM t) - 10),
     s AS (SELECT y AS YEAR, SUM(na_sales) AS NA_SALES, SUM(eu_sales) AS EU_SALES,
                  SUM(jp_sales) AS JP_SALES, SUM(other_sales) AS OTHER_SALES
           FROM k GROUP BY y)
SELECT YEAR, 'NA_SALES' AS REGION, NA_SALES AS SALES FROM s
UNION ALL SELECT YEAR, 'EU_SALES', EU_SALES FROM s
UNION ALL SELECT YEAR, 'JP_SALES', JP_SALES FROM s
UNION ALL SELECT YEAR, 'OTHER_SALES', OTHER_SALES FROM s
ORDER BY YEAR, REGION
"""

SALES_UNPARSED_YEARS_SQL = f"""
SELECT year AS RAW_YEAR, COUNT(*) AS ROWS FROM game_sales
WHERE {_YEAR_SQL} IS NULL GROUP BY year
"""

SALES_YEARLY_BY_GENRE_SQL = f"""
SELECT genre AS GENRE, {_YEAR_SQL} AS YEAR, SUM(global_sales) AS GLOBAL_SALES
FROM game_sales GROUP BY 1, 2
"""

SALES_TOTALS_BY_FILTER_SQL = """
SELECT COALESCE(platform, 'All') AS PLATFORM, COALESCE(genre, 'All') AS GENRE, ROWS,
       NA_SALES, EU_SALES, JP_SALES, GLOBAL_SALES
FROM (
  SELECT platform, genre, COUNT(*) AS ROWS, SUM(na_sales) AS NA_SALES, SUM(eu_sales) AS EU_SALES,
         SUM(jp_sales) AS JP_SALES, SUM(global_sales) AS GLOBAL_SALES
  FROM game_sales WHERE platform IS NOT NULL AND genre IS NOT NULL GROUP BY platform, genre
  UNION ALL
  SELECT platform, NULL, COUNT(*), SUM(na_sales), SUM(eu_sales), SUM(jp_sales), SUM(global_sales)
  FROM game_sales WHERE platform IS NOT NULL GROUP BY platform
  UNION ALL
  SELECT NULL, genre, COUNT(*), SUM(na_sales), SUM(eu_sales), SUM(jp_sales), SUM(global_sales)
  FROM game_sales WHERE genre IS NOT NULL GROUP BY genre
  UNION ALL
  SELECT NULL, NULL, COUNT(*), SUM(na_sales), SUM(eu_sales), SUM(jp_sales), SUM(global_sales)
  FROM game_sales
) x
"""

SALES_TRAILING_ROWS_SQL = f"""
WITH t AS (SELECT rank AS RANK, name AS NAME, platform AS PLATFORM, {_YEAR_SQL} AS YEAR,
                  genre AS GENRE, publisher AS PUBLISHER, na_sales AS NA_SALES,
                  eu_sales AS EU_SALES, jp_sales AS JP_SALES, other_sales AS OTHER_SALES,
                  global_sales AS GLOBAL_SALES FROM game_sales)
SELECT * FROM t WHERE YEAR >= (SELECT MAX(YEAR) FROM t) - 10
"""

SALES_LOAD_TYPED_SQL = f"""
SELECT rank AS RANK, name AS NAME, platform AS PLATFORM, {_YEAR_SQL} AS YEAR,
       genre AS GENRE, publisher AS PUBLISHER, na_sales AS NA_SALES, eu_sales AS EU_SALES,
       jp_sales AS JP_SALES, other_sales AS OTHER_SALES, global_sales AS GLOBAL_SALES
FROM game_sales
"""

SALES_REGIONAL_TREND_BY_PLATFORM_SQL = f"""
WITH t AS (SELECT platform, {_YEAR_SQL} AS y, * EXCLUDE (platform) FROM game_sales
           WHERE platform IS NOT NULL),
     s AS (SELECT platform, y, SUM(na_sales) AS NA_SALES, SUM(eu_sales) AS EU_SALES,
                  SUM(jp_sales) AS JP_SALES, SUM(other_sales) AS OTHER_SALES
           FROM t WHERE y IS NOT NULL GROUP BY platform, y),
     k AS (SELECT * FROM s QUALIFY y >= MAX(y) OVER (PARTITION BY platform) - 10)
SELECT platform AS PLATFORM, y AS YEAR, 'NA_SALES' AS REGION, NA_SALES AS SALES FROM k
UNION ALL SELECT platform, y, 'EU_SALES', EU_SALES FROM k
UNION ALL SELECT platform, y, 'JP_SALES', JP_SALES FROM k
UNION ALL SELECT platform, y, 'OTHER_SALES', OTHER_SALES FROM k
"""

_TITLE_SUMS = " UNION ALL ".join(
    f"SELECT '{m}' AS REGION, lower({sql_strip('name')}) AS TITLE, SUM({m}) AS SALES FROM game_sales GROUP BY 2"
    for m in ["NA_SALES", "EU_SALES", "JP_SALES", "OTHER_SALES", "GLOBAL_SALES"]
)
SALES_TOP_TITLES_SQL = f"""
SELECT REGION, rank() OVER (PARTITION BY REGION ORDER BY SALES DESC) AS POSITION, TITLE, SALES
FROM ({_TITLE_SUMS}) t WHERE TITLE <> '' AND SALES IS NOT NULL QUALIFY POSITION <= 10
"""
