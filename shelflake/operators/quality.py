"""Raw data quality checks: missing values, late arrivals, inconsistent text and price outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    ceil,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    floor,
    get,
    lit,
    size,
    when,
)

from shelflake.functions import books, prices, text, times
from shelflake.operators.crawls import catalogue_run_ordering
from shelflake.operators.curation import (
    DEFAULT_RULES,
    CurationRules,
    cleaning_audit,
    filter_finite_prices,
)
from shelflake.operators.ranks import percentile, price_counts, cumulative_price_counts
from shelflake.operators.sequences import Ordering, last_few
from shelflake.operators.skew import join_summary
from shelflake.schemas import DAY_COLUMNS, RAW_FIELDS
from shelflake.sources.scratch import materialize


def quality_profile(raw_df: DataFrame) -> DataFrame:
    """Count nulls, empty strings, extractor defaults and exact distinct values per raw field.

    A single scan computes the value counts of every field, and all metrics are derived from them.
    """
    name = col("column_name")
    value = col("value")
    row_count = col("count")
    is_default = (
        (name.isin("title", "availability") & (value == books.UNKNOWN))
        | ((name == "price_raw") & (value == books.DEFAULT_PRICE))
        | ((name == "rating") & (value == str(books.DEFAULT_RATING)))
        | ((name == "detail_url") & value.endswith("/"))
    )
    metrics_df = (
        raw_df.select(*(col(field).cast("string") for field in RAW_FIELDS))
        .unpivot([], list(RAW_FIELDS), "column_name", "value")
        .groupBy(name, value)
        .count()
        .groupBy(name)
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(when(value.isNull(), row_count)).alias("null_rows"),
            F.sum(when(value == "", row_count)).alias("empty_rows"),
            F.sum(when(is_default, row_count)).alias("default_rows"),
            count(value).alias("distinct_values"),
        )
    )
    field_names = explode(lit(list(RAW_FIELDS))).alias("column_name")
    fields_df = raw_df.sparkSession.range(1).select(field_names)
    return fields_df.join(metrics_df, "column_name", "left").fillna(0)


def late_arrivals(raw_df: DataFrame) -> DataFrame:
    """Count records and runs by upload day and ``lag_days`` since the scrape (null if unknown)."""
    scrape_date = times.utc_date(times.parse_instant(col("scraped_at"))).alias(
        "scraped"
    )
    lag = datediff(times.upload_date(), "scraped").alias("lag_days")
    return (
        raw_df.groupBy(*DAY_COLUMNS, "run_id", scrape_date)
        .count()
        .groupBy(*DAY_COLUMNS, lag)
        .agg(F.sum("count").alias("records"), count_distinct("run_id").alias("runs"))
    )


def price_recovery(raw_df: DataFrame) -> DataFrame:
    """Return each distinct raw price with its record count and inferred currency and amount."""
    price_text = col("price_raw")
    return (
        raw_df.filter(price_text.isNotNull())
        .groupBy(price_text)
        .agg(count("*").alias("records"))
        .withColumns(
            {
                "currency": prices.detect_currency(price_text),
                "amount": prices.lenient_amount(price_text),
            }
        )
    )


def availability_breakdown(raw_df: DataFrame) -> DataFrame:
    """Count total and in-stock records per shop and normalised availability text.

    Raw values are aggregated first, so normalisation runs once per group, not once per record.
    """
    availability = col("availability")
    row_count = col("count")
    # The join infers this filter on one side. Applying it to both lets them reuse one exchange.
    counts_df = (
        raw_df.filter(col("shop_id").isNotNull())
        .groupBy("shop_id", availability)
        .count()
    )
    normalised_df = counts_df.groupBy(
        "shop_id", text.wording(availability).alias("wording")
    ).agg(
        F.sum(row_count).alias("records"),
        F.sum(when(books.in_stock(availability), row_count).otherwise(0)).alias(
            "flagged_in_stock"
        ),
    )
    shop_totals_df = counts_df.groupBy("shop_id").agg(
        F.sum(row_count).alias("shop_rows")
    )
    joined_df = join_summary(normalised_df, shop_totals_df, ["shop_id"])
    return joined_df.withColumn("share", col("records") / col("shop_rows")).drop(
        "shop_rows"
    )


def check_run_quality(
    raw_df: DataFrame,
    runs_df: DataFrame,
    max_dropped_percent: int = 20,
    min_size_percent: int = 50,
    lookback: int = 5,
    rules: CurationRules = DEFAULT_RULES,
) -> DataFrame:
    """Classify each run as ``bad_prices``, ``too_small`` or ``passed``.

    ``usual_rows`` is the median row count of the catalogue's previous ``lookback`` runs.
    """
    audit_cols = ["run_id", "raw_rows", "dropped_rows"]
    audit_df = cleaning_audit(
        raw_df.dropna(subset="run_id"), "run_id", rules=rules
    ).select(*audit_cols)
    run_starts_df = runs_df.select("run_id", "base_url", "started_at")
    run_stats_df = materialize(
        audit_df.join(run_starts_df, "run_id", "left"), "run-sizes"
    )

    def with_rolling_median(df: DataFrame, ordering: Ordering) -> DataFrame:
        prior_counts = array_sort("earlier")
        midpoint = (size(prior_counts) - 1) / 2
        lower, upper = (
            get(prior_counts, fn(midpoint).cast("int")) for fn in (floor, ceil)
        )
        return ordering.annotate(
            df, earlier=last_few(col("raw_rows"), lookback)
        ).select(*audit_cols, ((lower + upper) / 2).alias("usual_rows"))

    has_base_url = col("base_url").isNotNull()
    baseline_df = catalogue_run_ordering().apply(
        run_stats_df.filter(has_base_url), with_rolling_median, weigh=runs_df
    )
    verdict = (
        when(
            col("dropped_rows") * 100 > col("raw_rows") * max_dropped_percent,
            "bad_prices",
        )
        .when(col("raw_rows") * 100 < col("usual_rows") * min_size_percent, "too_small")
        .otherwise("passed")
    )
    all_runs_df = baseline_df.unionByName(
        run_stats_df.filter(~has_base_url).select(*audit_cols), allowMissingColumns=True
    )
    return all_runs_df.withColumn("verdict", verdict)


def price_outliers(raw_df: DataFrame, factor: int = 5, min_rows: int = 3) -> DataFrame:
    """Return records priced over ``factor`` times above or below their listing's exact median.

    Only the few listings whose min or max price is an outlier are joined back to the records. They
    are materialized first, so Spark knows their size before deciding whether to shuffle.
    """
    priced_df = filter_finite_prices(
        raw_df.filter(books.is_listing_url(col("detail_url")))
    )
    pence = prices.to_pence(col("price_gbp"))
    median = col("median_pence")
    outlier_listings_df = (
        cumulative_price_counts(price_counts(priced_df, "detail_url"), "detail_url")
        .filter(col("key_rows") >= min_rows)
        .groupBy("detail_url")
        .agg(
            percentile(pence, 50).alias("median_pence"),
            F.min(pence).alias("least"),
            F.max(pence).alias("most"),
        )
        .filter((col("most") > median * factor) | (col("least") * factor < median))
        .select("detail_url", median)
    )
    direction = when(pence > median * factor, "high").when(
        pence * factor < median, "low"
    )
    record_cols = ["run_id", "detail_url", "scraped_at", "price_raw", "price_gbp"]
    return (
        priced_df.join(materialize(outlier_listings_df, "suspects"), "detail_url")
        .select(
            *record_cols,
            (median / 100).alias("median_price"),
            direction.alias("direction")
        )
        .dropna(subset="direction")
    )
