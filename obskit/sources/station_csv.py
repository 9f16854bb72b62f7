"""Station CSV files of mixed dialects, read by column name.

Input is a lines table ``(file_path, line_no, line[, received_at])`` (see
:mod:`obskit.sources.lines`). Line 1 of each file is its header. A small header table, one row
per file, records the file's dialect (byte-order mark, delimiter, trailing delimiter) and where
each wanted column sits in it; it is joined back to the data lines (broadcast once its row count
is checked), so every row is split with its own file's delimiter and its values are picked by
name. Files with different column orders therefore never swap values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obskit.features import FEATURES, MISSING_TOKENS, SOLAR
from obskit.functions.columns import DECIMAL_PATTERN, INTEGER_PATTERN
from obskit.functions.names import normalize_name_col
from obskit.sources.lines import strip_line_end, trim_ws

BOM = "\ufeff"
# Candidate delimiters in order of preference on a tie.
DELIMITERS = [",", ";", "\t", "|"]
STATION_COLUMNS = ["date"] + FEATURES + [SOLAR]


def station_lines(lines: DataFrame) -> DataFrame:
    """Lines of station files: paths ending '.csv', also compressed, outside any '_stats' folder."""
    path = F.col("file_path")
    return lines.filter(path.rlike(r"\.csv(\.gz|\.bz2)?$") & ~path.rlike(r"(^|/)_stats/"))


def _count(s: Column, d: str) -> Column:
    return F.length(s) - F.length(F.replace(s, F.lit(d), F.lit("")))


def _delimiter(h: Column) -> Column:
    """Most frequent of the candidate delimiters in the header; the earlier one wins a tie."""
    counts = [_count(h, d) for d in DELIMITERS]
    best = F.greatest(*counts)
    out = None
    for d, c in zip(DELIMITERS, counts):
        out = F.when(c == best, F.lit(d)) if out is None else out.when(c == best, F.lit(d))
    return out


def _split_regex(delim: Column) -> Column:
    """Regex that matches the delimiter literally."""
    return F.when(delim == "|", F.lit(r"\|")).otherwise(delim)


def clean_header(line: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(line, "^" + BOM, ""), "\r", "")


def file_headers(lines: DataFrame, delimiter: str | None = None) -> DataFrame:
    """One row per file: has_bom, delimiter, trailing_delimiter, the raw header fields
    (``raw_names``) and, when present, received_at. ``delimiter`` fixes the delimiter instead of
    detecting it."""
    extra = ["received_at"] if "received_at" in lines.columns else []
    first = lines.filter(F.col("line_no") == 1).dropDuplicates(["file_path"])
    h = clean_header(F.col("line"))
    delim = F.lit(delimiter) if delimiter else _delimiter(h)
    out = first.select("file_path", *extra,
                       F.col("line").startswith(BOM).alias("has_bom"),
                       h.alias("header_text"), delim.alias("delimiter"))
    return out.withColumns({
        "trailing_delimiter": F.col("header_text").endswith(F.col("delimiter")),
        "raw_names": F.split(F.col("header_text"), _split_regex(F.col("delimiter")), -1),
    })


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not blank after trimming."""
    return lines.filter((F.col("line_no") > 1) & (trim_ws(F.col("line")) != F.lit("")))


def _unquote(c: Column) -> Column:
    return F.regexp_replace(trim_ws(c), r'^"(.*)"$', "$1")


def split_fields(lines_with_header: DataFrame) -> Column:
    """The data line's fields, split at its file's delimiter outside quotes, trimmed and unquoted."""
    line, mark = strip_line_end(F.col("line")), _split_regex(F.col("delimiter"))
    quotes = F.regexp_count(line, F.lit('"'))
    # A delimiter is outside quotes if an even number of them follows; a stray quote is plain text.
    outside = F.concat(mark, F.lit('(?=([^"]*"[^"]*")*[^"]*$)'))
    quoted = (quotes > 0) & (quotes % 2 == 0)
    return F.transform(F.when(quoted, F.split(line, outside, -1)).otherwise(F.split(line, mark, -1)), _unquote)


def typed_rows(lines: DataFrame, name_form: str = "slug", columns: Sequence[str] = STATION_COLUMNS,
               delimiter: str | None = None, require: Sequence[str] = ()) -> DataFrame:
    """Data rows with the wanted columns as raw (trimmed, unquoted) strings, picked by name.

    Header names are normalised with ``name_form``; a column missing from a file or a line is null, and
    files whose header lacks a ``require`` column contribute no rows. Returns
    ``source_file, line_no, <columns...>`` (strings) plus ``received_at`` when present.
    """
    st = station_lines(lines)
    headers = file_headers(st, delimiter)
    names = F.transform(F.col("raw_names"), lambda n: normalize_name_col(n, name_form))
    idx = {c: F.array_position(names, F.lit(c)).cast("int").alias(f"_i_{c}") for c in columns}
    headers = headers.select("file_path", "delimiter", *idx.values())
    for c in require:
        headers = headers.filter(F.col(f"_i_{c}") > 0)
    rows = data_lines(st).join(headers, "file_path")
    # The explode of one value keeps the optimizer from repeating the split for every column.
    rows = rows.select("*", F.explode(F.array(split_fields(rows))).alias("_fields"))
    picked = {c: F.get(F.col("_fields"), F.col(f"_i_{c}") - 1) for c in columns}
    extra = ["received_at"] if "received_at" in lines.columns else []
    return rows.select(F.col("file_path").alias("source_file"), "line_no", *extra,
                       *[v.alias(c) for c, v in picked.items()])


def parse_date(c: Column) -> Column:
    """M/D/YYYY dates; anything else is null."""
    return F.when(c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_timestamp(c, F.lit("M/d/yyyy")).cast("date"))


def station_rows(lines: DataFrame, name_form: str = "slug") -> DataFrame:
    """Typed observation rows from every station file, matched by column name.

    Feature and solar fields become doubles when they are decimal numbers, else null (missing
    tokens and words alike; sentinel codes stay as values). ``obs_date`` comes from a 'date'
    column in M/D/YYYY form.
    """
    raw = typed_rows(lines, name_form)
    extra = ["received_at"] if "received_at" in lines.columns else []
    num = {c: F.when(F.col(c).rlike(DECIMAL_PATTERN), F.col(c).cast("double")) for c in FEATURES + [SOLAR]}
    return raw.select("source_file", "line_no", *extra, parse_date(F.col("date")).alias("obs_date"),
                      *[num[c].alias(c) for c in FEATURES + [SOLAR]])


def is_missing_token(c: Column) -> Column:
    return F.lower(c).isin(list(MISSING_TOKENS)) | c.isNull()


def unparsable(c: Column) -> Column:
    """True for a field that is neither a decimal number nor a word for a missing value."""
    return c.isNotNull() & ~is_missing_token(c) & ~c.rlike(DECIMAL_PATTERN)


def faulty_lines(lines: DataFrame) -> DataFrame:
    """Data lines of station files that have more or fewer fields than their header, or a feature
    value that can't be read: ``file_path, line_no, reason, bad_columns, line``.

    ``bad_columns`` names the features at fault in header order. A feature that a header names twice
    is read from its first column.
    """
    st = station_lines(lines)
    names = F.transform("raw_names", lambda n: normalize_name_col(n, "basic"))
    headers = file_headers(st).select("file_path", "delimiter", names.alias("_names"))
    rows = data_lines(st).join(headers, "file_path")
    rows = rows.select("*", F.explode(F.array(split_fields(rows))).alias("_fields"))
    found, wanted = F.size("_fields"), F.size("_names")
    at_fault = F.filter("_names", lambda n, i: n.isin(FEATURES) & (F.array_position("_names", n) == i + 1)
                        & unparsable(F.get("_fields", i)))
    reason = (F.when(found > wanted, "extra_fields").when(found < wanted, "missing_fields")
              .when(F.size("_bad") > 0, "unparsable_value"))
    out = rows.withColumn("_bad", at_fault).withColumn("reason", reason).where("reason IS NOT NULL")
    bad_columns = F.when(F.col("reason") == "unparsable_value", F.array_join("_bad", ","))
    return out.select("file_path", "line_no", "reason", bad_columns.alias("bad_columns"), "line")


def file_dialects(lines: DataFrame) -> DataFrame:
    """Per station file: has_bom, delimiter, header (names trimmed, lower-cased, joined with ','),
    trailing_delimiter, data_lines and received_at."""
    st = station_lines(lines)
    headers = file_headers(st)
    counts = data_lines(st).groupBy("file_path").agg(F.count(F.lit(1)).alias("data_lines"))
    names = F.concat_ws(",", F.transform(F.col("raw_names"), lambda n: F.lower(trim_ws(n))))
    return (headers.join(counts, "file_path", "left")
            .select("file_path", "has_bom", "delimiter", names.alias("header"), "trailing_delimiter",
                    F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"), "received_at"))


def header_names(lines: DataFrame) -> DataFrame:
    """Every header field of every station file with its three normalised forms."""
    headers = file_headers(station_lines(lines))
    fields = headers.select("file_path", F.posexplode("raw_names").alias("position", "raw_name"))
    return fields.select("file_path", F.col("position").cast("int"), "raw_name",
                         normalize_name_col(F.col("raw_name"), "basic").alias("basic"),
                         normalize_name_col(F.col("raw_name"), "slug").alias("slug"),
                         normalize_name_col(F.col("raw_name"), "units").alias("units"))


NON_FINITE_WORDS = ["NaN", "Infinity", "-Infinity"]


def column_types(lines: DataFrame) -> DataFrame:
    """Per (file, header position): the type a headed CSV read with inference gives the column
    ('int', 'bigint', 'double' or 'string') and how many non-empty values decided it.

    The data lines are exploded into (file, position, value) and reduced with boolean
    aggregates, which Spark combines on the map side before the shuffle.
    """
    st = station_lines(lines)
    headers = file_headers(st)
    rows = data_lines(st).join(headers.select("file_path", "delimiter", F.size("raw_names").alias("_w")), "file_path")
    cells = rows.select("file_path", "_w", F.posexplode(split_fields(rows)).alias("position", "v"))
    cells = cells.filter((F.col("position") < F.col("_w")) & (F.col("v") != F.lit("")))
    v = F.col("v")
    is_int = v.rlike(INTEGER_PATTERN)
    agg = cells.groupBy("file_path", "position").agg(
        F.count(F.lit(1)).alias("non_empty"),
        F.bool_and(is_int & v.try_cast("int").isNotNull()).alias("_int"),
        F.bool_and(is_int & v.try_cast("bigint").isNotNull()).alias("_big"),
        F.bool_and(v.rlike(DECIMAL_PATTERN) | v.isin(NON_FINITE_WORDS)).alias("_dbl"),
    )
    names = headers.select("file_path", F.posexplode("raw_names").alias("position", "column_name"))
    kind = (F.when(F.col("_int"), "int").when(F.col("_big"), "bigint").when(F.col("_dbl"), "double")
            .otherwise("string"))
    return (names.join(agg, ["file_path", "position"], "left")
            .select("file_path", F.col("position").cast("int"), "column_name",
                    F.coalesce(kind, F.lit("string")).alias("inferred_type"),
                    F.coalesce("non_empty", F.lit(0)).cast("bigint").alias("non_empty")))
