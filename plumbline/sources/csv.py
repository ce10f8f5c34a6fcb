"""Strict CSV parsing with multiple missing-value markers and a quarantine for invalid lines.

Spark's CSV reader supports only one missing-value marker, tolerates malformed quoting and drops
blank lines. Files are therefore read as text, which splits large files across tasks, and parsed
with SQL functions.

Dialect: all files start with the same header line; fields are comma-separated and may be enclosed
in double quotes; embedded quotes are escaped by doubling; each record is one line. Whitespace is
not trimmed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from plumbline.functions import sql
from plumbline.operators.columns import with_column_once
from plumbline.runtime import create_local_dataframe, prepare_for_wide_tables
from plumbline.sources.tables import write_table

#: Strings that spreadsheets, databases and C libraries use to represent a missing value.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

ACCEPTED = "accepted"
QUARANTINED = "quarantined"
SKIPPED = "skipped"

# Per-line metadata columns, added alongside the parsed fields.
_LINE_COLUMNS = ("source_file", "line", "problem", "outcome")

# Possessive quantifiers keep matching time linear in the line length.
_FIELD_PATTERN = r'(?:"((?:[^"]++|"")*+)"|([^",]*+))'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Type inference also accepts ".5" and "5." as numbers.
_LENIENT_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"

# For each supported type, a pattern matching values too short to overflow it.
_SAFE_CAST_PATTERNS = {
    "int": r"-?[0-9]{1,9}+",
    "bigint": r"-?[0-9]{1,18}+",
    "double": r"-?[0-9]{1,300}+(?:\.[0-9]++)?+",
    "string": r"[^\n]*+",
}


@dataclass(frozen=True)
class CsvLayout:
    """The schema and validation rules for a CSV export.

    Attributes:
        schema: The fields in positional order, each an integer, a double or a string.
        required: Fields that must not be missing.
        markers: Strings treated as missing values, whether quoted or not.
        codes: Per-field strings treated as real values even if they appear in ``markers``.
        is_inferred: Whether the schema was inferred from the data being parsed. If so, type
            validation is skipped, and a number that overflows a double becomes infinite.
    """

    schema: StructType
    required: Sequence[str] = ()
    markers: Sequence[str] = MISSING_MARKERS
    codes: Mapping[str, Sequence[str]] = field(default_factory=dict)
    is_inferred: bool = False

    def __post_init__(self) -> None:
        for column in self.schema:
            if column.name.lower() in _LINE_COLUMNS:
                raise ValueError(
                    f"Field {column.name} needs another name; that one is reserved."
                )
            if column.dataType.simpleString() not in _SAFE_CAST_PATTERNS:
                raise ValueError(
                    f"Field {column.name} must be one of {', '.join(_SAFE_CAST_PATTERNS)}."
                )

    def parsed_schema(self) -> StructType:
        """Return the schema of :class:`ParsedLines`: the data fields, then the line metadata."""
        metadata_fields = [StructField(name, StringType()) for name in _LINE_COLUMNS]
        return StructType([*self.schema, *metadata_fields])


@dataclass(frozen=True)
class ParsedLines:
    """All input lines, each tagged with an ``outcome``: accepted, quarantined or skipped.

    The output is partitioned by outcome and written in a single pass over the input files.
    """

    lines: DataFrame

    def accepted(self) -> DataFrame:
        """Return the accepted, typed rows without the metadata columns."""
        return self._with_outcome(ACCEPTED).drop(*_LINE_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return ``source_file``, ``line`` and ``problem`` for each rejected line."""
        return self._with_outcome(QUARANTINED).select("source_file", "line", "problem")

    def accounts(self, amount_col: str, file_name: Column | None = None) -> DataFrame:
        """Compute control totals for each file with at least one data line.

        Args:
            amount_col: The column to sum.
            file_name: The file name expression to group by. Defaults to the base name of
                ``source_file``.

        Returns:
            ``file_name``, ``n_accepted``, ``n_rejected``, and the ``n_amounts`` and ``total`` of
            the accepted rows.
        """
        file_name = (
            F.substring_index("source_file", "/", -1)
            if file_name is None
            else file_name
        )
        accepted_amount = F.when(
            F.col("outcome") == ACCEPTED, F.expr(sql.finite(amount_col))
        )
        return (
            self.lines.where(F.col("outcome") != SKIPPED)
            .groupBy(file_name.alias("file_name"))
            .agg(
                F.count_if(F.col("outcome") == ACCEPTED).alias("n_accepted"),
                F.count_if(F.col("outcome") == QUARANTINED).alias("n_rejected"),
                F.count(accepted_amount).alias("n_amounts"),
                F.sum(accepted_amount).alias("total"),
            )
        )

    def write(self, path: str) -> ParsedLines:
        """Write the lines to a new ``path``, partitioned by outcome, and read them back."""
        return ParsedLines(write_table(self.lines, path, partition_by=["outcome"]))

    def _with_outcome(self, outcome: str) -> DataFrame:
        return self.lines.where(F.col("outcome") == outcome)


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``input_dir`` recursively into ``source_file``, ``line`` and ``is_header`` columns.

    A text scan has no line numbers, so lines equal to the header are counted per file. One is
    flagged as that file's header, and any duplicates are treated as data lines.
    """
    text_df = spark.read.text(input_dir, recursiveFileLookup=True)
    header_row = text_df.where("_metadata.file_block_start = 0").first()
    lines_df = text_df.select(source_file(), F.col("value").alias("line"))
    matches_header = F.col("line").eqNullSafe(header_row.value if header_row else None)

    header_counts_df = (
        lines_df.where(matches_header).groupBy("source_file", "line").count()
    )
    numbered_df = header_counts_df.selectExpr(
        "source_file", "line", "explode(sequence(1, count)) AS number"
    )
    headers_df = numbered_df.selectExpr(
        "source_file", "line", "number = 1 AS is_header"
    )
    return (
        lines_df.where(~matches_header)
        .withColumn("is_header", F.lit(False))
        .union(headers_df)
    )


def source_file() -> Column:
    """Return the URL-decoded path of each row's source file."""
    return F.expr("url_decode(replace(_metadata.file_path, '+', '%2B')) AS source_file")


def parse_lines(lines_df: DataFrame, layout: CsvLayout) -> ParsedLines:
    """Parse lines into typed fields, recording validation errors. Skip headers and empty lines."""
    prepare_for_wide_tables(lines_df.sparkSession)
    is_missing = sql.is_one_of("value", layout.markers)
    if layout.codes:
        codes = sql.array(
            sql.texts(layout.codes.get(name, ())) for name in layout.schema.names
        )
        is_missing += f" AND NOT array_contains(get({codes}, at), value)"
    raw_values = f"transform({_split_fields_expr()}, (value, at) -> IF({is_missing}, NULL, value))"

    is_skipped = "is_header OR line = ''"
    validated_df = with_column_once(lines_df, "_texts", raw_values).selectExpr(
        "*", f"IF({is_skipped}, NULL, {_validation_error_expr(layout)}) AS problem"
    )
    cast_exprs = {
        column.name: f"try_cast(get(_texts, {i}) AS {column.dataType.simpleString()})"
        for i, column in enumerate(layout.schema)
    }
    outcome = f"IF({is_skipped}, '{SKIPPED}', IF(problem IS NULL, '{ACCEPTED}', '{QUARANTINED}'))"
    return ParsedLines(
        validated_df.selectExpr(
            *sql.alias_expressions(cast_exprs),
            "source_file",
            "IF(problem IS NULL, NULL, line) AS line",
            "problem",
            f"{outcome} AS outcome",
        )
    )


def infer_types(
    lines_df: DataFrame, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Infer each column's narrowest type from all lines with the same field count as the header.

    A column is ``bigint`` if all its non-missing values are valid bigints, ``double`` if they are
    all decimal numbers or every value is missing, and ``string`` otherwise.

    Returns:
        ``ordinal`` (1-based), ``header``, ``inferred_type``, ``n_present`` and ``n_missing``.
    """
    split_df = with_column_once(lines_df, "_fields", _split_fields_expr())
    header = split_df.where("is_header").select("_fields").first()
    if header is not None and header[0] is None:
        raise ValueError("The header has broken quoting.")
    names = header[0] if header else []

    records_df = split_df.where(
        f"NOT is_header AND line != '' AND array_size(_fields) = {len(names)}"
    )
    type_expr = f"""CASE WHEN {sql.is_one_of("value", markers)} THEN 'missing'
                    WHEN {_matches_type_expr("value", "bigint")} THEN 'bigint'
                    WHEN value RLIKE {sql.text(_LENIENT_DECIMAL_PATTERN)} THEN 'double'
                    ELSE 'string' END"""
    values_df = records_df.selectExpr("posexplode(_fields) AS (position, value)")
    type_counts_df = values_df.groupBy("position", F.expr(type_expr)).count()
    counts_by_column: list[dict[str, int]] = [{} for _ in names]
    for position, dtype, count in type_counts_df.collect():
        counts_by_column[position][dtype] = count

    rows = []
    for ordinal, (name, type_counts) in enumerate(
        zip(names, counts_by_column), start=1
    ):
        n_missing = type_counts.pop("missing", 0)
        widest_type = max(
            type_counts, key=("bigint", "double", "string").index, default="double"
        )
        rows.append((ordinal, name, widest_type, sum(type_counts.values()), n_missing))
    schema = "ordinal int, header string, inferred_type string, n_present bigint, n_missing bigint"
    return create_local_dataframe(lines_df.sparkSession, rows, schema)


def scan_csv(
    spark: SparkSession, input_dir: str, layout: CsvLayout | None = None
) -> ParsedLines:
    """Parse the CSV files in ``input_dir``, inferring ``layout`` in an extra pass if omitted."""
    lines_df = read_lines(spark, input_dir)
    if layout is None:
        columns = infer_types(lines_df).collect()
        ddl_fields = (
            f"{sql.quote_identifier(column.header)} {column.inferred_type}"
            for column in columns
        )
        layout = CsvLayout(StructType.fromDDL(", ".join(ddl_fields)), is_inferred=True)
    return parse_lines(lines_df, layout)


def _split_fields_expr() -> str:
    """Build SQL that splits ``line`` into unquoted fields, or returns null on malformed quoting.

    In lines with quotes, delimiters are first replaced with newlines, which no field can contain.
    """
    newline = sql.text("\n")
    quote = sql.text('"')
    escaped_quote = sql.text('""')
    newline_delimited = f"regexp_replace(concat(',', line), {sql.text(f',{_FIELD_PATTERN}')}, concat({newline}, '$1$2'))"
    unquoted = f"replace(substr({newline_delimited}, 2), {escaped_quote}, {quote})"
    return f"""CASE WHEN NOT contains(line, {quote}) THEN split(line, ',')
                    WHEN line RLIKE {sql.text(_VALID_LINE_PATTERN)} THEN split({unquoted}, {newline}) END"""


def _validation_error_expr(layout: CsvLayout) -> str:
    """Build SQL that returns the first validation error for ``_texts``, or null if it is valid."""
    dtypes = {column.name: column.dataType.simpleString() for column in layout.schema}

    # Fast path: one regex match validates nearly every line. Only the rest need per-field checks.
    safe_line_pattern = (
        r"\A"
        + r"\n".join(_SAFE_CAST_PATTERNS[dtype] for dtype in dtypes.values())
        + r"\z"
    )
    newline = sql.text("\n")
    is_safe_to_cast = (
        f"array_join(_texts, {newline}, '0') RLIKE {sql.text(safe_line_pattern)}"
    )
    type_cases = " ".join(
        f"WHEN '{dtype}' THEN {_matches_type_expr('value', dtype)}"
        for dtype in _SAFE_CAST_PATTERNS
    )
    is_valid = (
        f"value IS NULL OR CASE {sql.texts(dtypes.values())}[at] {type_cases} END"
    )
    invalid_position = (
        f"array_position(transform(_texts, (value, at) -> {is_valid}), false)"
    )
    invalid_field = f"get({sql.texts(dtypes)}, CAST({invalid_position} AS INT) - 1)"

    error_exprs = [
        "IF(_texts IS NULL, 'broken quoting', NULL)",
        f"IF(array_size(_texts) = {len(dtypes)}, NULL, 'wrong field count')",
        f"IF({layout.is_inferred} OR {is_safe_to_cast}, NULL, concat('bad number in ', {invalid_field}))",
        *(
            f"IF(get(_texts, {i}) IS NULL, {sql.text(f'missing {name}')}, NULL)"
            for i, name in enumerate(dtypes)
            if name in layout.required
        ),
    ]
    return f"coalesce({', '.join(error_exprs)})"


def _matches_type_expr(value: str, dtype: str) -> str:
    """Build SQL that checks whether the string ``value`` strictly parses as ``dtype``."""
    if dtype == "string":
        return "true"
    cast_expr = f"try_cast({value} AS {dtype})"
    pattern = _INTEGER_PATTERN
    if dtype == "double":
        cast_expr = sql.finite_or(cast_expr)
        pattern = _DECIMAL_PATTERN
    return f"({value} RLIKE {sql.text(pattern)} AND {cast_expr} IS NOT NULL)"
