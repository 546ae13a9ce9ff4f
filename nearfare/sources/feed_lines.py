"""Parse delivered CSV feed lines into typed rows, setting aside the lines that fail.

Every rule is a Column expression evaluated per line, so parsing is a narrow,
map-only stage that scales with the number of lines and never shuffles.

Line rules, in order:

* one trailing carriage return is dropped;
* empty lines and exact header lines are skipped (neither parsed nor rejected);
* fields are split on commas; a field wholly in double quotes may hold commas
  and loses its quotes;
* ``field_count``: the line must have exactly the layout's number of fields;
* ``missing_time``: the time field must not be blank;
* ``bad_number``: the time field must be an integer and every numeric field
  blank, a decimal number or ``NaN``.

Blank fields become null; text is kept as written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A field: a wholly double-quoted run (which may hold commas), or anything up to the next comma.
# Matched after a leading comma so every field, even an empty one, consumes input.
FIELD_PATTERN = r',("[^"]*"(?=,|$)|[^,]*)'
# Optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


@dataclass(frozen=True)
class Layout:
    """A feed's fixed CSV layout."""

    feed: str
    header: str
    fields: tuple[tuple[str, T.DataType], ...]
    time_field: str
    dropped: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.fields]

    @property
    def numeric(self) -> list[str]:
        return [n for n, t in self.fields if isinstance(t, (T.FloatType, T.DoubleType)) and n != self.time_field]


RIDE_LAYOUT = Layout(
    feed="rides",
    header="distance,cab_type,time_stamp,destination,source,price,surge_multiplier,id,product_id,name",
    fields=(
        ("distance", T.FloatType()), ("cab_type", T.StringType()), ("time_stamp", T.LongType()),
        ("destination", T.StringType()), ("source", T.StringType()), ("price", T.DoubleType()),
        ("surge_multiplier", T.DoubleType()), ("id", T.StringType()), ("product_id", T.StringType()),
        ("name", T.StringType()),
    ),
    time_field="time_stamp",
    dropped=("product_id",),
)

WEATHER_LAYOUT = Layout(
    feed="weather",
    header="temp,location,clouds,pressure,rain,time_stamp,humidity,wind",
    fields=(
        ("temp", T.FloatType()), ("location", T.StringType()), ("clouds", T.FloatType()),
        ("pressure", T.FloatType()), ("rain", T.FloatType()), ("time_stamp", T.LongType()),
        ("humidity", T.FloatType()), ("wind", T.FloatType()),
    ),
    time_field="time_stamp",
)

LAYOUTS = {RIDE_LAYOUT.feed: RIDE_LAYOUT, WEATHER_LAYOUT.feed: WEATHER_LAYOUT}


def strip_carriage_return(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(text: Column) -> Column:
    """Quote-aware comma split; a wholly quoted field loses its quotes."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'), F.substring(f, F.lit(2), F.length(f) - 2)
        ).otherwise(f),
    )


def _is_number(field: Column) -> Column:
    return (field == "") | (field == "NaN") | field.rlike(DECIMAL_PATTERN)


def classify(lines: DataFrame, layout: Layout, line_col: str = "line") -> DataFrame:
    """Add ``_text`` (line without CR), ``_fields`` and ``reason``.

    ``reason`` is null for a valid line, ``'skip'`` for an empty or header line,
    else the first rule the line breaks.
    """
    text = strip_carriage_return(F.col(line_col))
    df = lines.withColumn("_text", text).withColumn("_fields", split_fields(F.col("_text")))
    idx = {n: i for i, n in enumerate(layout.names)}

    def field(name: str) -> Column:
        return F.try_element_at(F.col("_fields"), F.lit(idx[name] + 1))

    time = field(layout.time_field)
    numbers_ok = F.lit(True)
    for n in layout.numeric:
        numbers_ok = numbers_ok & _is_number(field(n))
    time_ok = time.rlike(INTEGER_PATTERN) & time.try_cast("long").isNotNull()
    reason = (
        F.when((F.col("_text") == "") | (F.col("_text") == layout.header), F.lit("skip"))
        .when(F.size("_fields") != len(layout.fields), F.lit("field_count"))
        .when(time == "", F.lit("missing_time"))
        .when(~(time_ok & numbers_ok), F.lit("bad_number"))
    )
    return df.withColumn("reason", reason)


def typed_fields(layout: Layout) -> list[Column]:
    """Typed columns from ``_fields`` of a valid line: blank -> null, text kept as written."""
    out = []
    for i, (name, dtype) in enumerate(layout.fields):
        if name in layout.dropped:
            continue
        f = F.try_element_at(F.col("_fields"), F.lit(i + 1))
        value = f if isinstance(dtype, T.StringType) else f.try_cast(dtype)
        out.append(F.when(f != "", value).alias(name))
    return out


def parse_lines(lines: DataFrame, layout: Layout, keys=("file_name", "line_no")) -> DataFrame:
    """Typed rows of the valid lines of one feed, keyed by ``keys``."""
    c = classify(lines.where(F.col("feed") == layout.feed), layout)
    return c.where(F.col("reason").isNull()).select(*keys, *typed_fields(layout))


def read_csv_folder(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Typed rows of the valid lines of all CSV files below ``path``, in the layout's fixed schema."""
    files = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    return parse_lines(files.select(F.lit(layout.feed).alias("feed"), F.col("value").alias("line")), layout, keys=())


def rejected_lines(lines: DataFrame, layouts=(RIDE_LAYOUT, WEATHER_LAYOUT)) -> DataFrame:
    """Every non-empty, non-header line that fails its feed's rules, with the first failed rule."""
    parts = None
    for layout in layouts:
        c = classify(lines.where(F.col("feed") == layout.feed), layout)
        bad = c.where(F.col("reason").isNotNull() & (F.col("reason") != "skip")).select(
            "line_id", "feed", "file_name", "line_no", "reason", "line",
        )
        parts = bad if parts is None else parts.unionByName(bad)
    return parts
