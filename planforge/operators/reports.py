"""Sales reporting: typed load, totals, yearly series and regional trends.

Every report is one lazy plan: scan with pruned columns, partial aggregate,
one shuffle of the partial results, final aggregate.  Only aggregated rows
leave the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from planforge.functions.formats import format_dollars
from planforge.functions.text import strip_ws, whole_number
from planforge.schema import REGIONS, SALES_COLUMNS, TOTAL_MEASURES

ALL = "All"


def type_sales(raw: DataFrame) -> DataFrame:
    """Typed sales facts: upper-case names, YEAR parsed from its raw text.

    Other values are copied unchanged (text is not trimmed).  A year such as
    '2006.0' or ' 2006' becomes 2006; 'N/A', empty or fractional years are NULL.
    """
    return raw.select(
        *[whole_number("YEAR").alias("YEAR") if c == "YEAR" else F.col(c) for c in SALES_COLUMNS]
    )


def filter_dimensions(df: DataFrame, **selected: str | None) -> DataFrame:
    """Keep rows whose column equals the selected value; 'All' (or None) skips it.

    Matching is exact (case and spaces matter) and NULL never matches.
    """
    for column, value in selected.items():
        if value is not None and value != ALL:
            df = df.where(F.col(column.upper()) == F.lit(value))
    return df


def _sums(measures: list[str]) -> list[Column]:
    return [F.sum(m).alias(m) for m in measures]


def sales_totals(df: DataFrame, measures: list[str] = TOTAL_MEASURES) -> DataFrame:
    """One row of exact sums; a row of NULLs when nothing is summed."""
    return df.agg(*_sums(measures))


def formatted_totals(df: DataFrame, measures: list[str] = TOTAL_MEASURES) -> DataFrame:
    """The totals as dollar text with thousands separators."""
    totals = sales_totals(df, measures)
    return totals.select(*[format_dollars(m).alias(m) for m in measures])


def sums_by_parsed_year(raw: DataFrame, by: list[str], measures: list[str], year: str = "YEAR") -> DataFrame:
    """Sums of ``measures`` per ``by`` columns and parsed year, from rows whose
    year is still raw text.

    Sums decompose over the raw texts that parse to one year, so rows are
    first reduced by their raw year text (map-side, before any shuffle), the
    year is parsed on those few reduced rows, and a second small aggregation
    merges texts that give the same year ('2006', ' 2006', '2006.0').  The
    parse runs once per distinct text per task instead of once per row.
    The output year is an aggregate (the group's own parsed year), so a later
    filter on it stays above the reduction instead of being pushed down to
    every input row, where it would parse the raw text again.
    """
    by = list(by)
    pre = raw.groupBy(*by, year).agg(*[F.sum(m).alias(m) for m in measures])
    types = {f.name: f.dataType for f in pre.schema.fields}
    parsed = pre.withColumn("_PARSED", whole_number(year))
    out = parsed.groupBy(*by, "_PARSED").agg(
        F.max("_PARSED").alias(year), *[F.sum(m).cast(types[m]).alias(m) for m in measures]
    )
    return out.select(*by, year, *measures)


def latest_parsed_year(raw: DataFrame, year: str = "YEAR") -> DataFrame:
    """One row: the largest parsed year of rows with a raw year text, NULL if none.

    The raw texts are reduced to distinct values first, so only those are parsed.
    """
    texts = raw.select(year).distinct()
    return texts.agg(F.max(whole_number(year)).alias(f"LATEST_{year}"))


def yearly_sales(df: DataFrame, measure: str = "GLOBAL_SALES", year: str = "YEAR") -> DataFrame:
    """Sum of ``measure`` per year, NULL years forming their own group, in
    ascending year order with the NULL year last."""
    return (
        df.groupBy(year)
        .agg(F.sum(measure).alias(measure))
        .orderBy(F.asc_nulls_last(year))
    )


def latest_year(df: DataFrame, year: str = "YEAR") -> DataFrame:
    """One row: the largest non-NULL year, NULL for empty input."""
    return df.agg(F.max(year).alias(f"LATEST_{year}"))


def trailing_years(df: DataFrame, year: str = "YEAR", lookback: int = 10) -> DataFrame:
    """Rows whose year lies between L - lookback and L, L the input's latest year.

    The bound is a scalar subquery, so it is computed by Spark on the cluster
    and the span is ``lookback + 1`` years.  Empty input gives no rows.
    """
    bound = df.agg(F.max(year)).scalar()
    return df.where(F.col(year) >= bound - F.lit(lookback))


def unpivot_regions(df: DataFrame, ids: list[str], measures: list[str] = REGIONS,
                    name: str = "REGION", value: str = "SALES") -> DataFrame:
    """Measures to rows: one row per id tuple and measure, NULL values kept."""
    return df.unpivot(ids, measures, name, value)


def regional_trend(df: DataFrame, year: str = "YEAR", measures: list[str] = REGIONS,
                   lookback: int = 10, raw_year: bool = False) -> DataFrame:
    """Regional sums per year over the latest year and the ``lookback`` before it,
    in long form (YEAR, REGION, SALES), ordered by year.

    The input is aggregated by year first, a small result with one row per
    year; the latest year and the filter then work on that result.  With
    ``raw_year`` the year column is raw text, reduced before it is parsed
    (see ``sums_by_parsed_year``).
    """
    if raw_year:
        per_year = sums_by_parsed_year(df, [], measures, year).where(F.col(year).isNotNull())
    else:
        per_year = df.where(F.col(year).isNotNull()).groupBy(year).agg(*_sums(measures))
    kept = trailing_years(per_year, year, lookback)
    return unpivot_regions(kept, [year], measures).orderBy(year, "REGION")


def regional_trend_by(df: DataFrame, by: str, year: str = "YEAR",
                      measures: list[str] = REGIONS, lookback: int = 10, raw_year: bool = False) -> DataFrame:
    """``regional_trend`` for every non-NULL value of ``by``, each value from its
    own latest year.

    Aggregation by (by, year) comes first; the per-group latest year is a
    window over that small aggregated result, partitioned by ``by``.
    """
    from pyspark.sql import Window

    if raw_year:
        per_year = sums_by_parsed_year(df.where(F.col(by).isNotNull()), [by], measures, year).where(
            F.col(year).isNotNull())
    else:
        per_year = (
            df.where(F.col(by).isNotNull() & F.col(year).isNotNull())
            .groupBy(by, year)
            .agg(*_sums(measures))
        )
    latest = F.max(year).over(Window.partitionBy(by))
    kept = (
        per_year.withColumn("_LATEST", latest)
        .where(F.col(year) >= F.col("_LATEST") - F.lit(lookback))
        .drop("_LATEST")
    )
    return unpivot_regions(kept, [by, year], measures)


def totals_by_filter(df: DataFrame, dims: list[str] = ("PLATFORM", "GENRE"),
                     measures: list[str] = TOTAL_MEASURES) -> DataFrame:
    """Totals for every combination of filter choices, 'All' included.

    Rows are first summed per combination of values, so that the CUBE only
    expands those sums: each grouping set is a choice where a grouped-out
    dimension means 'All'.  A NULL dimension value is not a
    choice of its own (it is only counted under 'All').
    """
    dims = list(dims)
    combined = df.groupBy(*dims).agg(F.count(F.lit(1)).alias("ROWS"), *_sums(measures))
    agg = combined.cube(*dims).agg(
        *[F.sum(c).cast(combined.schema[c].dataType).alias(c) for c in ["ROWS", *measures]],
        *[F.grouping(d).alias(f"_ALL_{d}") for d in dims],
    )
    for d in dims:
        agg = agg.where((F.col(f"_ALL_{d}") == 1) | F.col(d).isNotNull())
    return agg.select(
        *[F.when(F.col(f"_ALL_{d}") == 1, F.lit(ALL)).otherwise(F.col(d)).alias(d) for d in dims],
        "ROWS",
        *measures,
    )


def unparsed_years(raw: DataFrame, year: str = "YEAR") -> DataFrame:
    """Rows whose year text does not parse, counted per raw text (NULL too)."""
    return (
        raw.where(whole_number(year).isNull())
        .groupBy(F.col(year).alias(f"RAW_{year}"))
        .agg(F.count(F.lit(1)).alias("ROWS"))
    )


def top_titles(sales: DataFrame, places: int = 10) -> DataFrame:
    """REGION, POSITION, TITLE and SALES of the titles that sold best in each region and worldwide.

    Titles are taken together whatever their case and outer white space; NULL
    and blank ones are left out.  Titles that tie share a position, and all of
    them stay.  Each task ranks its own titles first, so that only the best of
    them are shuffled.
    """
    measures = [*REGIONS, "GLOBAL_SALES"]
    titles = sales.withColumn("TITLE", F.lower(strip_ws("NAME"))).where("TITLE != ''").groupBy("TITLE").agg(*[F.sum(m).alias(m) for m in measures])
    long = titles.unpivot("TITLE", measures, "REGION", "SALES").where("SALES is not null")
    best_first = Window.partitionBy("REGION").orderBy(F.desc("SALES"))
    return long.withColumn("POSITION", F.rank().over(best_first)).where(F.col("POSITION") <= places).select("REGION", "POSITION", "TITLE", "SALES")
