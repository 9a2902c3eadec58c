"""Lead-sheet ingest: CSV text lines to the lead dimension, with rejects.

Each sheet is one CSV file stored as text lines. A line is split into fields
at commas outside double quotes; quotes around a field are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import keep_first, surrogate_keys

# Header of a lead sheet, in column order.
LEAD_HEADER = ("Lead_ID", "First_Name", "Last_Name", "Email", "Phone_Number", "Company_Name",
               "Lead_Source", "Lead_Status", "Engagement_Score", "Contact_Date")
LEAD_COLUMNS = ("source_lead_id", "first_name", "last_name", "email", "phone_number", "company_name",
                "lead_source", "lead_status", "engagement_score_text", "contact_date_text")

_FIELD = r'(?:"[^"]*"|[^,"]*)'
# A well-formed line has exactly ten fields.
TEN_FIELDS = rf"^{_FIELD}(?:,{_FIELD}){{9}}$"
# A comma separates fields only when an even number of quotes follows it.
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

DIM_LEAD_COLUMNS = ["lead_id", "source_lead_id", "first_name", "last_name", "email", "phone_number",
                    "company_name", "lead_source", "lead_status", "engagement_score", "contact_date"]


def parse_lead_lines(lines: DataFrame) -> DataFrame:
    """Data lines of every sheet with their fields and ``reason`` (NULL when valid).

    Header lines (line_no 1) and empty lines are dropped; a NULL line_no
    means the line's position is unknown and the line is data. Rejected lines are
    those without exactly ten fields (lines of spaces too), with a score that is not
    an integer or does not fit one of 32 bits, or with a date that is not a real
    yyyy-MM-dd day.
    """
    data = lines.where(F.coalesce(F.col("line_no") != 1, F.lit(True)) & (F.col("line") != ""))
    well_formed = F.col("line").rlike(TEN_FIELDS)
    parts = F.split(F.col("line"), FIELD_SEPARATOR)
    fields = [F.when(well_formed, F.regexp_replace(parts[i], r'^"(.*)"$', "$1")).alias(name)
              for i, name in enumerate(LEAD_COLUMNS)]
    parsed = data.select("line_id", "sheet_name", "line", well_formed.alias("_ok"), *fields)
    score_ok = (F.col("engagement_score_text") == "") | F.col("engagement_score_text").rlike(r"^[+-]?\d+$")
    score = F.col("engagement_score_text").try_cast("int")
    day = F.when(F.col("contact_date_text").rlike(r"^\d{4}-\d{2}-\d{2}$"),
                 F.try_to_date("contact_date_text", "yyyy-MM-dd"))
    reason = (F.when(~F.col("_ok"), F.lit("field_count"))
              .when(~score_ok, F.lit("engagement_score"))
              .when((F.col("engagement_score_text") != "") & score.isNull(), F.lit("engagement_score_range"))
              .when(day.isNull(), F.lit("contact_date")))
    return parsed.select(
        "*",
        F.when(score_ok, score).alias("engagement_score"),
        day.alias("contact_date"),
        reason.alias("reason"),
    ).drop("_ok")


def distinct_leads(parsed: DataFrame) -> DataFrame:
    """One row per Lead_ID among valid lines; the lowest line_id wins."""
    first = keep_first(parsed.where(F.col("reason").isNull()), "source_lead_id", "line_id")
    return first.select(*[c for c in DIM_LEAD_COLUMNS if c != "lead_id"])


def lead_dimension(parsed: DataFrame) -> DataFrame:
    """One row per Lead_ID among valid lines (lowest line_id wins), keyed 1..n by Lead_ID text."""
    return surrogate_keys(distinct_leads(parsed), "lead_id", "source_lead_id").select(*DIM_LEAD_COLUMNS)


def rejected_lead_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "sheet_name", "line", "reason")


def ingest_lead_lines(lines: DataFrame, out: str) -> DataFrame:
    """Write the lead dimension and the rejected lines under ``out``; return the dimension."""
    spark = lines.sparkSession
    parsed = parse_lead_lines(lines)
    outcome = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    parsed.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(f"{out}/lines")
    staged = spark.read.parquet(f"{out}/lines")
    rejected_lead_lines(staged.where(F.col("outcome") == "rejected")).write.mode("overwrite") \
        .parquet(f"{out}/rejects")
    lead_dimension(staged.where(F.col("outcome") == "valid")).write.mode("overwrite").parquet(f"{out}/dim_lead")
    return spark.read.parquet(f"{out}/dim_lead")


def read_lead_files(spark, path: str) -> DataFrame:
    """Lead spreadsheets saved as CSV files, as (line_id, sheet_name, line_no, line).

    A file's header line gets line_no 1; other lines get no position, which
    the parser treats as data. line_id is unique and follows each file's
    order, and no shuffle is needed to assign it.
    """
    header = ",".join(LEAD_HEADER)
    raw = spark.read.text(path).select(F.input_file_name().alias("sheet_name"), F.col("value").alias("line"))
    return raw.select(F.monotonically_increasing_id().alias("line_id"), "sheet_name",
                      F.when(F.col("line") == header, F.lit(1)).cast("int").alias("line_no"), "line")


def lead_funnel_by_source(leads: DataFrame) -> DataFrame:
    """Leads, converted leads and conversion share per lead source as written."""
    return (leads.groupBy("lead_source")
            .agg(F.count(F.lit(1)).alias("leads"),
                 F.count(F.when(F.col("lead_status") == "Converted", 1)).alias("converted"))
            .withColumn("conversion_rate", F.col("converted").cast("double") / F.col("leads")))


# --- The same results in SQL ------------------------------------------------------

_CAPTURE = r'("[^"]*"|[^,"]*)'
_TEN_CAPTURES = "^" + ",".join([_CAPTURE] * 10) + "$"
_NAMES = ", ".join(f"'{c}'" for c in LEAD_COLUMNS)
_UNQUOTE = ",\n       ".join(
    f"regexp_replace(f.{c}, '^\"(.*)\"$', '\\1') AS {c}" for c in LEAD_COLUMNS)
LEAD_FIELDS_SQL = f"""
WITH raw AS (
  SELECT line_id, regexp_extract(line, '{_TEN_CAPTURES}', [{_NAMES}]) AS f
  FROM lead_lines
  WHERE line_no <> 1 AND regexp_full_match(line, '{_TEN_CAPTURES}')),
fields AS (
  SELECT line_id, {_UNQUOTE}
  FROM raw),
valid AS (
  SELECT *, CASE WHEN engagement_score_text <> '' THEN TRY_CAST(engagement_score_text AS INTEGER) END
              AS engagement_score,
         CAST(try_strptime(contact_date_text, '%Y-%m-%d') AS DATE) AS contact_date
  FROM fields
  WHERE (engagement_score_text = '' OR regexp_full_match(engagement_score_text, '[+-]?[0-9]+')
         AND TRY_CAST(engagement_score_text AS INTEGER) IS NOT NULL)
    AND regexp_full_match(contact_date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND try_strptime(contact_date_text, '%Y-%m-%d') IS NOT NULL),
leads AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_lead_id ORDER BY line_id) AS rn
                 FROM valid) v WHERE rn = 1)
"""
LEAD_SHEET_INGEST_SQL = LEAD_FIELDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY source_lead_id) AS BIGINT) AS lead_id, source_lead_id,
       first_name, last_name, email, phone_number, company_name, lead_source, lead_status,
       engagement_score, contact_date
FROM leads"""
LEAD_FUNNEL_BY_SOURCE_SQL = LEAD_FIELDS_SQL + """
SELECT lead_source, count(*) AS leads, count(*) FILTER (WHERE lead_status = 'Converted') AS converted,
       CAST(count(*) FILTER (WHERE lead_status = 'Converted') AS DOUBLE) / count(*) AS conversion_rate
FROM leads GROUP BY lead_source"""
