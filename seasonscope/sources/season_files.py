"""Delivered season files: tagging, staging, parsing, quarantine and checks.

A season file is named ``leagues_<LEAGUE>_<YEAR>_per_game_per_game<suffix>.csv``;
league and year exist only in the name.  Its lines are comma separated with no
quoting: a blank first line, a header repeated every 20 data lines, and data
lines of 30 fields.  All parsing is Spark SQL string functions, so the work is
spread over the line table and stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import strip_marker
from ..session import saved
from ..spec import FILE_HEADER, FILE_MEASURES
from .sinks import CODEC

NAME_PATTERN = r"^leagues_([A-Z]+)_([0-9]{4})_"
HEADER_TOKEN = "FG%"
SEPARATOR = ","
FIELDS = len(FILE_HEADER)
WHOLE_NUMBER = r"^0*[0-9]{1,9}$"  # fits an int
DECIMAL_NUMBER = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# 1-based positions of the integer fields (Rk, Age, G, GS) and decimal fields (MP onwards).
INT_FIELDS = (1, 4, 6, 7)
DECIMAL_FIELDS = tuple(range(8, FIELDS + 1))
# Whole lines without a bad field, told by one match instead of one for each field.
WELL_FORMED = r"\A" + SEPARATOR.join(
    "[0-9]{0,9}" if i in INT_FIELDS else r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)?" if i in DECIMAL_FIELDS else "[^,]*"
    for i in range(1, FIELDS + 1)) + r"\z"
STAGED_SCHEMA = "league string, file_name string, line_no int, line string, year int"
DEFAULT_FIRST_YEAR, DEFAULT_LAST_YEAR = 1980, 2016


def read_season_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all season files under ``folder``: file_name, line_no,
    modified_at and line, as in a table of delivered lines.

    Files with other names are ignored.  Large files are read in several
    parts at once, so a line's number is its place in its part plus the lines of
    the parts before.  The lines are saved before they are numbered: a file that
    is replaced meanwhile cannot give lines of two versions.
    """
    part = ["file_name", "_start"]
    # Spark gives the name as in a URL, where blanks are encoded but "+" is not.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    read = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "leagues_*").text(folder)
            .select(name.alias("file_name"), F.col("_metadata.file_block_start").alias("_start"),
                    F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
                    F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
            .where(F.col("file_name").rlike(NAME_PATTERN)))
    lines = saved(read, "season-folder")
    before = F.coalesce(F.sum("_lines").over(
        Window.partitionBy("file_name").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = (lines.groupBy(*part).agg(F.count("*").alias("_lines"), F.min("_id").alias("_first"))
             .select(*part, (before + 1 - F.col("_first")).alias("_shift")))
    # Saved first: Spark then knows how small the table is and does not shuffle the lines to join it.
    return lines.join(saved(parts, "file-parts"), part).select(
        "file_name", (F.col("_id") + F.col("_shift")).cast("int").alias("line_no"), "modified_at", "line")


def file_league(name: Column) -> Column:
    return F.nullif(F.regexp_extract(name, NAME_PATTERN, 1), F.lit(""))


def file_year(name: Column) -> Column:
    return F.nullif(F.regexp_extract(name, NAME_PATTERN, 2), F.lit("")).cast("int")


def is_header(line: Column) -> Column:
    return line.contains(HEADER_TOKEN)


def has_separator(line: Column) -> Column:
    return line.contains(SEPARATOR)


# ----------------------------------------------------------------- staging

def tag_season_lines(lines: DataFrame, first: int | None = None, last: int | None = None) -> DataFrame:
    """Lines of season files, tagged with league and year.  ``first`` and
    ``last`` bound the years, if given.  Blank and comma-less lines are dropped;
    headers stay."""
    name = F.col("file_name")
    tagged = (lines.where(name.rlike(NAME_PATTERN) & has_separator(F.col("line")))
              .select(file_league(name).alias("league"), file_year(name).alias("year"),
                      "file_name", "line_no", "line"))
    return between_years(tagged, first, last)


def between_years(tagged: DataFrame, first: int | None, last: int | None) -> DataFrame:
    if first is not None:
        tagged = tagged.where(F.col("year") >= first)
    return tagged if last is None else tagged.where(F.col("year") <= last)


def write_staged(tagged: DataFrame, path: str) -> None:
    """Write tagged lines partitioned by year.  Only the years present in
    ``tagged`` are replaced, so a rerun or a resumed run rewrites whole years
    and never appends to one.  Large years are written by several tasks."""
    (tagged.hint("rebalance", "year")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", CODEC).partitionBy("year").parquet(path))


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """All staged years as one data set."""
    staged = spark.read.schema(STAGED_SCHEMA).parquet(path)
    return staged.select("league", "year", "file_name", "line_no", "line")


def read_staged_years(spark: SparkSession, path: str, years) -> DataFrame:
    """Staged rows of the given years; only those partitions are listed and read."""
    years = sorted({int(y) for y in years})
    staged = read_staged(spark, path)
    if not years:
        return staged.where(F.lit(False))
    return staged.where(F.col("year").isin(years))


# ----------------------------------------------------------------- parsing

def _field(i: int) -> Column:
    return F.col("_f")[i - 1]


def classify_lines(tagged: DataFrame) -> DataFrame:
    """Data lines (comma, no header token) with ``reason`` (NULL when well
    formed, else ``field_count`` or ``bad_number``) and ``field`` (first bad
    1-based field for ``bad_number``).  Single fields are looked at only in lines
    that do not match as a whole, and by one function for all fields: an
    expression for each would make code too long for the JVM to compile."""
    data = tagged.where(~is_header(F.col("line"))).withColumn("_f", F.split(F.col("line"), SEPARATOR, -1))

    def is_bad(value: Column, i: Column) -> Column:
        number = (F.when((i + 1).isin(*INT_FIELDS), value.rlike(WHOLE_NUMBER))
                  .when((i + 1).isin(*DECIMAL_FIELDS), value.rlike(DECIMAL_NUMBER)).otherwise(True))
        return (value != F.lit("")) & ~number

    count_ok = F.size("_f") == F.lit(FIELDS)
    first_bad = F.when(count_ok, F.nullif(F.array_position(F.transform("_f", is_bad), True), F.lit(0)))
    reason = (F.when(~count_ok, F.lit("field_count"))
              .when(first_bad.isNotNull(), F.lit("bad_number")))
    doubtful = ~F.col("line").rlike(WELL_FORMED)
    return data.withColumns({"reason": F.when(doubtful, reason), "field": F.when(doubtful, first_bad.cast("int"))})


def _blank_null(i: int) -> Column:
    return F.nullif(_field(i), F.lit(""))


def typed_fields(classified: DataFrame) -> DataFrame:
    """Typed record of each well-formed data line, with its line kept."""
    return typed_records(classified.where(F.col("reason").isNull())).drop("reason", "field")


def typed_records(classified: DataFrame) -> DataFrame:
    """Typed record of each data line; malformed lines have no values, only a reason."""
    fields = F.when(F.col("reason").isNull(), F.col("_f"))
    return _with_decimals(classified.withColumn("_f", fields)).select(
        "file_name", "line_no", "league", "year", *_record_fields(), "line", "reason", "field")


def keyed_lines(tagged: DataFrame) -> DataFrame:
    """The well-formed data lines, with only those fields that tell player seasons and
    their repeated lines apart.  :func:`line_records` gives the others."""
    return classify_lines(tagged).where(F.col("reason").isNull()).select(
        "league", "year", *_record_fields()[1:6], "line")


def line_records(lines: DataFrame, carry: tuple[str, ...] = ("league", "year")) -> DataFrame:
    """Typed record of lines known to be well formed, after the columns ``carry``."""
    return _with_decimals(lines.withColumn("_f", F.split("line", SEPARATOR, -1))).select(*carry, *_record_fields())


def _with_decimals(lines: DataFrame) -> DataFrame:
    """Decimal fields are converted as one array, which keeps the code short enough for
    the JVM to compile."""
    first, last = DECIMAL_FIELDS[0], DECIMAL_FIELDS[-1]
    return lines.withColumn("_d", F.transform(F.slice("_f", first, last - first + 1),
                                              lambda x: F.nullif(x, F.lit("")).cast("double")))


def _record_fields() -> list[Column]:
    return [
        _blank_null(1).cast("int").alias("rk"),
        F.nullif(strip_marker(_field(2)), F.lit("")).alias("name"),
        _blank_null(3).alias("position"),
        _blank_null(4).cast("int").alias("age"),
        _blank_null(5).alias("team"),
        _blank_null(6).cast("int").alias("gp"),
        _blank_null(7).cast("int").alias("gs"),
        *[F.col("_d")[i].alias(m) for i, m in enumerate(["mp", *FILE_MEASURES])],
    ]


def parse_season_lines(tagged: DataFrame) -> DataFrame:
    """Typed records of the well-formed data lines."""
    return typed_fields(classify_lines(tagged)).drop("line")


def quarantine(tagged: DataFrame) -> DataFrame:
    """Data lines that cannot be parsed, with the reason and first bad field."""
    return malformed(classify_lines(tagged))


def malformed(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "league", "year", "reason", "field", "line"))


# ------------------------------------------------------------------ checks

_CHECKED_COLUMNS = ["GS", *FILE_HEADER[8:]]


def validate_files(lines: DataFrame) -> DataFrame:
    """Per delivered file: line kinds, malformed lines, TOT and marked rows,
    and the GS/measure columns blank in every well-formed data line."""
    name, line = F.col("file_name"), F.col("line")
    files = lines.where(name.rlike(NAME_PATTERN))
    is_data = has_separator(line) & ~is_header(line)
    classified = classify_lines(files.where(is_data).select(
        file_league(name).alias("league"), file_year(name).alias("year"), "file_name", "line_no", "line"))
    ok = F.col("reason").isNull()
    per_data = classified.groupBy("file_name").agg(
        F.count(F.when(~ok, F.lit(1))).alias("malformed"),
        F.count(F.when(ok & (_field(5) == F.lit("TOT")), F.lit(1))).alias("tot_rows"),
        F.count(F.when(ok & _field(2).contains("*"), F.lit(1))).alias("marked_rows"),
        F.count(F.when(ok, F.lit(1))).alias("_ok"),
        *[F.count(F.when(ok & (_field(FILE_HEADER.index(c) + 1) != F.lit("")), F.lit(1))).alias(f"_filled_{j}")
          for j, c in enumerate(_CHECKED_COLUMNS)])
    per_file = files.groupBy("file_name").agg(
        F.max("modified_at").alias("modified_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~has_separator(line), F.lit(1))).alias("blank_lines"),
        F.count(F.when(is_header(line), F.lit(1))).alias("header_lines"),
        F.count(F.when(is_data, F.lit(1))).alias("data_lines"))
    blank = F.filter(F.array(*[F.when((F.col("_ok") > 0) & (F.col(f"_filled_{j}") == 0), F.lit(c))
                               for j, c in enumerate(_CHECKED_COLUMNS)]), lambda x: x.isNotNull())
    out = per_file.join(per_data, "file_name", "left")
    return out.select(
        "file_name", file_league(name).alias("league"), file_year(name).alias("year"), "modified_at",
        "lines", "blank_lines", "header_lines", "data_lines",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("malformed", "tot_rows", "marked_rows")],
        F.coalesce(blank, F.array().cast("array<string>")).alias("blank_columns"))


def missing_files(lines: DataFrame, leagues: DataFrame) -> DataFrame:
    """League seasons played by a file-fed league with no delivered file."""
    delivered = (lines.select(F.regexp_extract("file_name", r"^leagues_([^_]+)_([0-9]{4})_", 1).alias("league_code"),
                              F.regexp_extract("file_name", r"^leagues_([^_]+)_([0-9]{4})_", 2).alias("_y"))
                 .where(F.col("_y") != "").select("league_code", F.col("_y").cast("int").alias("year")).distinct())
    played = (leagues.where(F.col("feed") == "files")
              .select("league_code", F.explode(F.sequence("first_season", "last_season")).alias("year")))
    return played.join(delivered, ["league_code", "year"], "left_anti")


COPY_SUFFIX = r" \([0-9]+\)\.csv$"


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Base names delivered as several copies, and how many data-line texts
    are missing from at least one copy."""
    base = F.regexp_replace("file_name", COPY_SUFFIX, ".csv")
    named = lines.withColumn("base_name", base)
    copies = (named.groupBy("base_name").agg(
        F.countDistinct("file_name").alias("copies"),
        F.min("modified_at").alias("first_modified"), F.max("modified_at").alias("last_modified"))
        .where(F.col("copies") >= 2))
    data = named.where(has_separator(F.col("line")) & ~is_header(F.col("line")))
    presence = data.groupBy("base_name", "line").agg(F.countDistinct("file_name").alias("_in"))
    differing = (presence.join(copies.select("base_name", "copies"), "base_name")
                 .where(F.col("_in") < F.col("copies"))
                 .groupBy("base_name").agg(F.count(F.lit(1)).alias("differing_lines")))
    return (copies.join(differing, "base_name", "left")
            .select("base_name", file_league(F.col("base_name")).alias("league"),
                    file_year(F.col("base_name")).alias("year"), "copies", "first_modified", "last_modified",
                    F.coalesce("differing_lines", F.lit(0)).cast("long").alias("differing_lines")))
