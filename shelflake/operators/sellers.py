"""Reports on the newer raw columns, which curation drops: sellers, tags, discounts and reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode_outer,
    lit,
)


def seller_tag_report(typed_raw_df: DataFrame) -> DataFrame:
    """Compute total and sponsored counts, mean discount and max review count per seller and tag.

    The schema is inferred from the files, so a column that is missing or has drifted to another
    type is treated as null. Records without tags are grouped under a null tag.
    """
    types = {field.name: field.dataType for field in typed_raw_df.schema}

    def column_or_null(name: str, target_type: str, *accepted_types: str) -> Column:
        is_compatible = name in types and types[name].typeName() in accepted_types
        return (col(name) if is_compatible else lit(None)).cast(target_type)

    has_seller_code = "code" in getattr(types.get("seller"), "names", ())
    seller_code = (col("seller.code") if has_seller_code else lit(None)).cast("string")
    tags = array_distinct(
        array_compact(column_or_null("tags", "array<string>", "array"))
    )
    return (
        typed_raw_df.withColumn("tag", explode_outer(tags))
        .groupBy(seller_code.alias("seller_code"), "tag")
        .agg(
            count("*").alias("records"),
            count_if(column_or_null("sponsored", "boolean", "boolean")).alias(
                "sponsored_records"
            ),
            avg(column_or_null("discount", "double", "long", "double")).alias(
                "avg_discount"
            ),
            F.max(column_or_null("review_count", "long", "long")).alias(
                "max_review_count"
            ),
        )
    )
