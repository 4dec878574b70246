"""DuckDB subqueries shared by multiple SQL statements."""


def build_priced_sql(source: str) -> str:
    """Build a subquery adding ``price_gbp`` and derived columns, without filtering on price."""
    return rf"""(
    SELECT *,
           CASE WHEN isfinite(price_gbp) THEN round(price_gbp * 100) END AS pence,
           coalesce(trim(availability, ' ') = 'In stock', false) AS in_stock,
           CASE WHEN rating >= 4 THEN 'high' WHEN rating = 3 THEN 'medium' ELSE 'low' END
               AS rating_band,
           CASE WHEN price_gbp < 20 THEN 'budget' WHEN price_gbp <= 40 THEN 'mid' ELSE 'premium' END
               AS price_category
    FROM (
        SELECT *, regexp_replace(price_raw, '[£,\s\x0b]', '', 'g') AS digits,
               CASE WHEN regexp_full_match(
                        digits, '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)')
                    THEN coalesce(round(try_cast(digits AS DECIMAL(18, 6)), 2)::DOUBLE,
                                  try_cast(digits AS DOUBLE))
               END AS price_gbp
        FROM {source}))"""


def build_timestamped_sql(source: str) -> str:
    """Build a subquery parsing ``scraped_at`` into a ``seen_at`` timestamp (null if invalid)."""
    return rf"""(
    SELECT *, CASE WHEN regexp_full_match(
                       scraped_at, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{{6}})?Z')
                   THEN try_cast(rtrim(scraped_at, 'Z') AS TIMESTAMP) END AS seen_at
    FROM {source})"""


def build_observations_sql(source: str) -> str:
    """Build a subquery for rows with a listing URL, valid timestamp and finite positive price."""
    return f"""(
    SELECT * FROM {build_timestamped_sql(build_priced_sql(source))}
    WHERE {HAS_LISTING_URL} AND seen_at IS NOT NULL AND pence > 0)"""


HAS_LISTING_URL = "detail_url NOT LIKE '%/'"
TITLE_KEY = r"nullif(nullif(trim(regexp_replace(lower(title), '[\s\x0b]+', ' ', 'g'), ' '), ''), 'unknown')"
MEAN_PRICE = """CASE WHEN isfinite(max(price_gbp))
    THEN ((2 * sum(pence::HUGEINT) + count(*)) // (2 * count(*)))::DOUBLE / 100
    ELSE max(price_gbp) END"""
RAW_COLUMNS = "title, price_raw, rating, availability, detail_url, page, scraped_at"
CURATED_COLUMNS = """title, rating, availability, detail_url, page AS source_page, scraped_at,
    price_gbp, in_stock, price_category, rating_band"""
LATEST_FIRST = "seen_at DESC, price_gbp, rating, in_stock, title"

PRICED = build_priced_sql("raw_books")
CURATED = f"(SELECT * FROM {PRICED} WHERE price_gbp > 0)"
FINITE_PRICED = f"(SELECT * FROM {PRICED} WHERE pence > 0)"
TIMESTAMPED = f"(SELECT * FROM {build_timestamped_sql(PRICED)} WHERE {HAS_LISTING_URL} AND seen_at IS NOT NULL)"
OBSERVATIONS = build_observations_sql("raw_books")
LAGGED_PRICES = f"""(
    SELECT *, lag(price_gbp) OVER (PARTITION BY detail_url ORDER BY seen_at) AS previous_price
    FROM (SELECT detail_url, seen_at, min(price_gbp) AS price_gbp FROM {OBSERVATIONS} GROUP BY ALL))"""

REQUESTS = """(
    SELECT DISTINCT run_id, page, status, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
           coalesce(status BETWEEN 400 AND 599, true) AS stops
    FROM fetched_pages)"""

LINES = r"""(
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS record
    FROM (
        SELECT file_id, run_id, make_timestamp(epoch_us(uploaded_at))::DATE AS upload_date,
               unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
        FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM raw_files)))"""

FILE_RECORDS = f"""(
    SELECT file_id, run_id, line_no, upload_date, record,
           strftime(upload_date, '%Y') AS year, strftime(upload_date, '%m') AS month,
           strftime(upload_date, '%d') AS day,
           record ->> 'title' AS title, record ->> 'price_raw' AS price_raw,
           record ->> 'availability' AS availability, record ->> 'detail_url' AS detail_url,
           record ->> 'scraped_at' AS scraped_at,
           CASE WHEN json_type(record, 'rating') LIKE '%BIGINT'
                THEN try_cast(record ->> 'rating' AS INT) END AS rating,
           CASE WHEN json_type(record, 'page') LIKE '%BIGINT'
                THEN try_cast(record ->> 'page' AS INT) END AS page
    FROM {LINES} WHERE record IS NOT NULL)"""
