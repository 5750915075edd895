"""Read and write the CSV format used to transfer the location table between databases.

Strings are quoted, escape quotes by doubling them and may span lines. Backslashes are literal. An unquoted empty
field is null, while a quoted one is ''. Spark's CSV reader reads a multiline file in a single task, does not
report line numbers and drops some characters, so records and fields are parsed with string functions instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from placewright.functions.json_text import is_json
from placewright.functions.reuse import with_column_evaluated_once
from placewright.operators.ordered import row_index_in_partition, with_running_values
from placewright.operators.skew import salted_join
from placewright.schemas import (
    COORDINATE,
    JSON_COLUMNS,
    KEY,
    LOCATION_SCHEMA,
    TEXT,
    TIME,
)
from placewright.scratch import write_scratch_table
from placewright.sources.folders import Folder

# The CSV column order matches the table's, with the last two columns swapped.
CSV_SCHEMA = StructType(
    [
        *LOCATION_SCHEMA.fields[:-2],
        LOCATION_SCHEMA["enrichment_api_response"],
        LOCATION_SCHEMA["location_type"],
    ]
)
HEADER = ",".join(f'"{name}"' for name in CSV_SCHEMA.names)

_OPEN_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_FIELD_PATTERN}"|(?:[^",][^,]*+)?+)'
_FIELD_AND_COMMA_PATTERN = rf"\G({_FIELD_PATTERN}),"
_UNCLOSED_QUOTE_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_OPEN_FIELD_PATTERN}\z"
_COMPLETE_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}\r?\z"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"
_VERSION_PREFIX = "edition-"


def read_records(
    spark: SparkSession, path: str, longest_record: int = 64 << 20
) -> DataFrame:
    """Read CSV records as `line_id` (starting line, numbered across all files), `file_name` and `csv_record`.

    Files are read line by line in parallel. A quote opens only at the start of a field and closes only at its end.
    If a quote is not closed properly, each line it spans becomes a separate record, and the first is malformed. A
    multiline record over `longest_record` bytes fails the job, so no task collects a large part of a file.
    """
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_name",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
        "value AS line",
    )
    quote_state_df = _with_quote_state(lines_df)
    start_line = F.when(~F.col("continues"), F.col("line_no"))
    multiline_df = with_running_values(
        quote_state_df.filter("continues OR ends_open"),
        [],
        ["line_no"],
        previous={"begun": start_line},
    )
    fragments_df, _ = write_scratch_table(
        multiline_df.withColumn("line_id", F.coalesce(start_line, "begun"))
    )

    size_error = F.raise_error(
        F.format_string(
            f"the CSV record at line %d has over {longest_record} bytes", "line_id"
        )
    )
    terminated_df, _ = write_scratch_table(
        fragments_df.groupBy("line_id")
        .agg(
            F.bool_or(~F.col("ends_open")).alias("closes"),
            F.sum(F.octet_length("line") + 1).alias("bytes"),
        )
        .filter("closes")
        .select(
            "line_id",
            F.when(F.col("bytes") > longest_record, size_error)
            .otherwise(True)
            .alias("closes"),
        )
    )
    fragments_df = salted_join(
        fragments_df, terminated_df, ["line_id"], "left", spread_by=["line_no"]
    )
    record_text = F.expr(
        r"array_join(sort_array(collect_list(struct(line_no, line))).line, '\n') AS csv_record"
    )
    records_df = (
        fragments_df.filter("closes").groupBy("line_id", "file_name").agg(record_text)
    )
    for single_line_df in (
        quote_state_df.filter("NOT (continues OR ends_open)"),
        fragments_df.filter("closes IS NULL"),
    ):
        records_df = records_df.union(
            single_line_df.select("line_no", "file_name", "line")
        )
    return records_df.withColumn(
        "csv_record", F.regexp_replace("csv_record", r"\r\z", "")
    )


def _with_quote_state(lines_df: DataFrame) -> DataFrame:
    """Number the lines and flag whether each starts (`continues`) or ends (`ends_open`) inside a quoted field.

    Each line is parsed twice, as if starting outside and inside quotes. If both end in the same state, the line resets
    the quote state; otherwise it preserves or toggles the previous state. The state at any line therefore follows
    from the last reset and the parity of the toggles since.
    """
    quoted_line = F.concat(F.lit('"'), "line")
    flagged_df = lines_df.withColumns(
        {
            "opens": F.col("line").rlike(_UNCLOSED_QUOTE_PATTERN),
            "stays": quoted_line.rlike(_UNCLOSED_QUOTE_PATTERN),
        }
    ).withColumn(
        "fits_inside", F.col("stays") | quoted_line.rlike(_COMPLETE_RECORD_PATTERN)
    )
    resets_sql = "opens = stays OR NOT fits_inside"
    toggles_sql = "opens AND fits_inside AND NOT stays"
    increments = {"line_no": F.lit(1), "flips": F.expr(f"int({toggles_sql})")}
    numbered_df = with_running_values(
        flagged_df, [], ["file_name", "place"], totals=increments
    ).drop("place")
    reset_state = {"settled": F.expr(f"if({resets_sql}, int(opens) - flips, NULL)")}
    continues_sql = f"fits_inside AND (coalesce(settled, -flips_before_file) + flips - int({toggles_sql})) % 2 = 1"
    return (
        with_running_values(
            numbered_df,
            ["file_name"],
            ["line_no"],
            totals={"own_flips": increments["flips"]},
            previous=reset_state,
        )
        .withColumn("flips_before_file", F.expr("flips - own_flips"))
        .withColumn("continues", F.expr(continues_sql))
        .selectExpr(
            "line_no",
            "file_name",
            "line",
            "continues",
            "if(continues, stays, opens) AS ends_open",
        )
    )


def field_sql(name: str) -> str:
    """Return SQL that extracts the named field from a record split by `with_fields`."""
    return f"get(fields, {CSV_SCHEMA.names.index(name)})"


def with_fields(records_df: DataFrame) -> DataFrame:
    """Drop headers, split records into `fields` and flag those with 45 fields and no extra text as `well_formed`."""

    def unquote(raw: Column) -> Column:
        inner = raw.substr(F.lit(2), F.length(raw) - 2)
        return F.when(
            raw.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).when(raw != "", raw)

    raw_fields = F.regexp_extract_all(
        F.expr("csv_record || ','"), F.lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    split_df = with_column_evaluated_once(
        with_column_evaluated_once(records_df, "_raw", raw_fields),
        "fields",
        F.transform("_raw", unquote),
    )
    well_formed_sql = (
        f"size(_raw) = {len(CSV_SCHEMA)} AND array_join(_raw, ',') = csv_record"
    )
    return (
        split_df.filter(f"NOT ({field_sql(KEY)} <=> '{KEY}')")
        .withColumn("well_formed", F.expr(well_formed_sql))
        .drop("_raw")
    )


def parse_records(records_df: DataFrame) -> DataFrame:
    """Parse non-header records into the 45 typed columns and a rejection `reason`, which is null for valid records."""
    fields_df = with_fields(records_df).selectExpr(
        *records_df.columns,
        "well_formed",
        *[f"{field_sql(name)} AS {name}" for name in CSV_SCHEMA.names],
    )
    cast_checks_sql = " ".join(
        f"WHEN {column.name} IS NOT NULL AND {_cast_field_sql(column)} IS NULL THEN 'bad_value:{column.name}'"
        for column in LOCATION_SCHEMA
        if column.dataType != TEXT
    )
    reason = F.coalesce(
        F.expr(
            f"CASE WHEN NOT well_formed THEN 'field_count' WHEN {KEY} IS NULL THEN 'null_key' {cast_checks_sql} END"
        ),
        *[
            F.when(F.col(name).isNotNull() & ~is_json(name), f"bad_json:{name}")
            for name in JSON_COLUMNS
        ],
    )
    cast_exprs = [
        f"{_cast_field_sql(column)} AS {column.name}" for column in LOCATION_SCHEMA
    ]
    return fields_df.withColumn("reason", reason).selectExpr(
        *records_df.columns, "reason", *cast_exprs
    )


def _cast_field_sql(column: StructField) -> str:
    """Return SQL that casts a string field to its column type, yielding null for invalid values."""
    name = column.name
    if column.dataType == TEXT:
        return name
    if isinstance(column.dataType, BooleanType):
        return rf"if({name} RLIKE r'\A(?i:true|false)\z', try_cast({name} AS boolean), NULL)"
    cast_sql = f"try_cast({name} AS {column.dataType.simpleString()})"
    return (
        f"if({name} RLIKE r'{_TIMESTAMP_PATTERN}', {cast_sql}, NULL)"
        if column.dataType == TIME
        else cast_sql
    )


def to_csv_record() -> Column:
    """Serialize a location row as a CSV record without a line terminator."""

    def format_field_sql(column: StructField) -> str:
        name = column.name
        if isinstance(column.dataType, BooleanType):
            return f"CASE {name} WHEN true THEN 'True' WHEN false THEN 'False' END"
        if isinstance(column.dataType, IntegerType):
            return f"string({name})"
        text_sql = {
            TIME: f"to_csv(struct({name}), map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS'))",
            COORDINATE: f"string({name})",
            TEXT: f"""replace({name}, '"', '""')""",
        }[column.dataType]
        return f"""concat('"', {text_sql}, '"')"""

    field_exprs = [f"coalesce({format_field_sql(column)}, '')" for column in CSV_SCHEMA]
    return F.expr(f"concat_ws(',', {', '.join(field_exprs)})")


def write_records(records_df: DataFrame, folder: Folder) -> Folder:
    """Write `csv_record` as UTF-8 files, each with a header, to the next versioned subdirectory and return it."""
    is_first_row = row_index_in_partition() == 0
    lines_df = records_df.select(
        F.concat(F.when(is_first_row, HEADER + "\n").otherwise(""), "csv_record")
    )
    with folder.draft() as draft:
        lines_df.write.option("maxRecordsPerFile", 0).text(draft.path, lineSep="\n")
        # The first task writes a file even if it has no rows.
        for name in draft.names("part-00000-*"):
            if not (draft / name).size()[1]:
                draft.write_text(name, HEADER + "\n")
        while not draft.publish(
            name := f"{_VERSION_PREFIX}{folder.last_number(_VERSION_PREFIX) + 1:06d}"
        ):
            continue
    return folder / name
