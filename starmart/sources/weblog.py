"""Access-log ingest: combined-log-format lines to typed web requests.

A line is parsed by one anchored regular expression. Lines that do not match,
or whose time is not a real calendar time (31 Feb), are set aside as rejects
with a reason. Times are converted to UTC using the line's zone; a line without
a zone is taken as UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.devices import device_class
from starmart.functions.text import regex_groups

# English month abbreviations as they appear in log times, January first.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# IP ident user [dd/Mon/yyyy:HH:mm:ss zone] "method path protocol" status bytes "referrer" "agent"
# The zone (+hhmm or -hhmm) may be missing, and a space may stand before ']'.
ACCESS_LINE = (
    r'^(\S+) (\S+) (\S+) '
    r'\[(\d{2})/(' + "|".join(MONTHS) + r')/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ?([+-]\d{4})?\] '
    r'"(\S+) (\S+) (\S+)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"$'
)
GROUPS = ("client_ip", "ident", "user", "day", "mon", "year", "hour", "minute", "second", "zone",
          "method", "path", "protocol", "status", "bytes", "referrer", "user_agent")

PARSED_COLUMNS = ["line_id", "client_ip", "username", "log_time", "method", "path", "status",
                  "bytes", "referrer", "user_agent", "device_class"]
REJECT_COLUMNS = ["line_id", "file_name", "line", "reason"]


def _dash_to_null(c):
    return F.when(c != "-", c)


def parse_access_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every input line with its parsed fields and ``reason`` (NULL when the line parsed).

    The line is matched and split into its groups in one step (see
    ``regex_groups``); every field is then read from that array. All work
    stays in JVM expressions.
    """
    text = F.col(line_col)
    staged = lines.withColumn("_groups", regex_groups(text, ACCESS_LINE, len(GROUPS)))
    matched = F.col("_groups").isNotNull()
    g = {name: F.col("_groups")[i] for i, name in enumerate(GROUPS)}
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), g["mon"]).cast("int")
    local = F.try_make_timestamp_ntz(g["year"].cast("int"), month, g["day"].cast("int"),
                                     g["hour"].cast("int"), g["minute"].cast("int"),
                                     g["second"].cast("int"))
    zone = F.when(g["zone"] != "", g["zone"])
    offset_minutes = (F.when(F.substring(zone, 1, 1) == "-", -1).otherwise(1)
                      * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 4, 2).cast("int")))
    utc = F.timestamp_add("MINUTE", -F.coalesce(offset_minutes, F.lit(0)), local)
    size = _dash_to_null(g["bytes"]).try_cast("long")
    reason = (F.when(~matched | text.isNull(), F.lit("unparseable"))
              .when(local.isNull(), F.lit("invalid_time"))
              .when((g["bytes"] != "-") & size.isNull(), F.lit("invalid_bytes")))
    return staged.select(
        *lines.columns,
        g["client_ip"].alias("client_ip"),
        _dash_to_null(g["user"]).alias("username"),
        utc.alias("log_time"),
        g["method"].alias("method"),
        g["path"].alias("path"),
        g["status"].cast("int").alias("status"),
        size.alias("bytes"),
        _dash_to_null(g["referrer"]).alias("referrer"),
        g["user_agent"].alias("user_agent"),
        device_class(g["user_agent"]).alias("device_class"),
        reason.alias("reason"),
    )


def parsed_requests(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def ingest_access_log(lines: DataFrame, out: str) -> DataFrame:
    """Parse ``lines`` (line_id, file_name, line) once and write requests and rejects.

    Both outcomes come from one pass: the parsed frame is written partitioned
    by outcome, so each line's regular expression runs once, and readers of one
    outcome prune the other's files. Returns a scan of the parsed requests.
    """
    parsed = parse_access_log(lines)
    outcome = F.when(F.col("reason").isNull(), F.lit("parsed")).otherwise(F.lit("rejected"))
    staged = parsed.select(
        *PARSED_COLUMNS,
        F.when(F.col("reason").isNotNull(), F.col("file_name")).alias("file_name"),
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        "reason", outcome.alias("outcome"))
    staged.write.mode("overwrite").partitionBy("outcome").parquet(out)
    spark = lines.sparkSession
    return spark.read.parquet(out).where(F.col("outcome") == "parsed").select(*PARSED_COLUMNS)


def read_rejects(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).where(F.col("outcome") == "rejected").select(*REJECT_COLUMNS)


def read_access_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw access-log files as (line_id, file_name, line).

    line_id is a unique number that grows with a line's position inside its
    input split; it needs no sort or shuffle.
    """
    raw = spark.read.text(path).select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))
    return raw.select(F.monotonically_increasing_id().alias("line_id"), "file_name", "line")


# --- The same parse in SQL -------------------------------------------------------

_FIELDS = ", ".join(f"'{g}'" for g in GROUPS)
WEBLOG_FILE_INGEST_SQL = f"""
WITH m AS (
  SELECT line_id, regexp_extract(line, '{ACCESS_LINE}', [{_FIELDS}]) AS g
  FROM access_log WHERE regexp_full_match(line, '{ACCESS_LINE}')),
t AS (
  SELECT *, try_strptime(g.day || '/' || g.mon || '/' || g.year || ' ' || g.hour || ':' || g.minute
                         || ':' || g.second, '%d/%b/%Y %H:%M:%S') AS local_time
  FROM m)
SELECT line_id, g.client_ip AS client_ip, nullif(g.user, '-') AS username,
       CAST(local_time - to_minutes(CASE WHEN g.zone = '' THEN 0
            ELSE (CASE WHEN substr(g.zone, 1, 1) = '-' THEN -1 ELSE 1 END)
                 * (CAST(substr(g.zone, 2, 2) AS INTEGER) * 60 + CAST(substr(g.zone, 4, 2) AS INTEGER))
            END) AS TIMESTAMP) AS log_time,
       g.method AS method, g.path AS path, CAST(g.status AS INTEGER) AS status,
       TRY_CAST(nullif(g.bytes, '-') AS BIGINT) AS bytes, nullif(g.referrer, '-') AS referrer,
       g.user_agent AS user_agent,
       CASE WHEN contains(g.user_agent, 'iPad')
                 OR (contains(g.user_agent, 'Android') AND NOT contains(g.user_agent, 'Mobile')) THEN 'Tablet'
            WHEN contains(g.user_agent, 'iPhone') OR contains(g.user_agent, 'iPod')
                 OR contains(g.user_agent, 'Mobile') THEN 'Mobile'
            ELSE 'Desktop' END AS device_class
FROM t WHERE local_time IS NOT NULL AND (g.bytes = '-' OR TRY_CAST(g.bytes AS BIGINT) IS NOT NULL)"""
