"""File I/O for CSV, JSON Lines and XML with an explicit schema.

As usual in Spark, files whose names start with a dot or an underscore are skipped.
"""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    col,
    concat,
    from_xml,
    inline,
    is_valid_utf8,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.fields import (
    BYTE_ORDER_MARK,
    VERBATIM_XML_OPTIONS,
    extract_fields_by_header,
    parse_csv_document,
    csv_values,
    parse_json_lines_document,
    parse_json_object,
    build_string_schema,
    parse_xml_document,
)
from tallyhouse.operators.lookups import Lookup, enrich
from tallyhouse.operators.routing import union_by_name
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.lines import assemble_csv_records, scan_lines
from tallyhouse.sources.workspace import materialize

# By default Spark reads a quoted empty field as null and drops NUL characters in quoted fields.
# With a random null marker that won't occur in the data, only an unquoted empty field is null.
_CSV_READ_OPTIONS = {
    "escape": '"',
    "enforceSchema": False,
    "nullValue": uuid.uuid4().hex,
    "charToEscapeQuoteEscaping": '"',
}
_CSV_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# XML sections in which tags are not parsed: CDATA, comments and processing instructions.
_CDATA_PATTERN = r"<!\[CDATA\[.*?]]>"
_XML_COMMENT_OR_PI_PATTERN = r"<!--.*?-->|<\?(?!xml\s).*?\?>"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    header: bool = True,
    multiline: bool = False,
    **options: object,
) -> DataFrame:
    """Read a CSV file or directory with standard quoting. The header, if any, must match the schema.

    ``multiline`` allows quoted line breaks but limits parallelism to one task per file. ``options``
    are passed to Spark's reader, e.g. ``sep``, ``encoding``, ``mode``, or ``quote=""`` for unquoted files.
    """
    read_options = {
        **_CSV_READ_OPTIONS,
        "header": header,
        "multiLine": multiline,
        **options,
    }
    return spark.read.schema(schema).options(**read_options).csv(path)


def write_csv(
    rows: DataFrame, folder: str, header: bool = True, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a directory of CSV files and return the rows read back from it.

    Values round-trip exactly: nulls stay distinct from empty strings, and whitespace is preserved.
    With ``partition_by``, only the partitions present in ``rows`` are overwritten.
    """
    writer = rows.write.options(**_CSV_WRITE_OPTIONS, header=header, lineSep="\n").mode(
        "overwrite"
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
    writer.csv(folder)
    written = read_csv(
        rows.sparkSession, folder, rows.schema, header, multiline=True, lineSep="\n"
    )
    return written.select(rows.columns)


def require_no_hidden_files(spark: SparkSession, folder: str, *extensions: str) -> None:
    """Raise if Spark would silently skip an underscore-prefixed file with one of the ``extensions``."""
    names = Location(spark, folder).names(hidden=True)
    if skipped := [
        name for name in names if name.startswith("_") and name.endswith(extensions)
    ]:
        raise ValueError(
            f"Spark cannot read {', '.join(skipped)} in {folder}; drop the underscore"
        )


def parse_csv_by_header(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Extract ``fields`` as strings from scanned CSV lines by header name; column order may vary by file."""
    record = regexp_replace("raw_record", rf"\A{BYTE_ORDER_MARK}", "")
    non_blank = assemble_csv_records(lines).filter(trim(record) != "")
    records = materialize(
        non_blank.select("file_path", "record_no", csv_values(record).alias("values"))
    )
    headers = records.groupBy("file_path").agg(
        F.min(struct("record_no", "values")).alias("header")
    )
    data_rows = enrich(records, Lookup(headers, ["file_path"])).filter(
        "record_no > header.record_no"
    )
    row_struct = extract_fields_by_header(col("header.values"), col("values"), fields)
    return data_rows.select(row_struct.alias("row")).select("row.*")


def parse_json_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Parse scanned lines into rows, dropping any line that is not exactly one JSON object."""
    return lines.select(
        inline(array_compact(array(parse_json_object(col("line"), schema))))
    )


def read_xml(
    spark: SparkSession,
    path: str,
    schema: str,
    row_tag: str,
    files: Column | None = None,
) -> DataFrame:
    """Read one row per ``row_tag`` element, preserving its text verbatim.

    Spark's XML reader uses one task per file. This splits files on the row's closing tag instead,
    so large files are read in parallel. It falls back to Spark's reader for files that are unsafe to
    split: those with nested rows, a closing row tag that contains whitespace or appears inside CDATA
    or a comment, custom entities, or an encoding other than UTF-8.

    Args:
        files: Predicate on ``_metadata``. Files that don't match are never opened.
    """
    end_tag = f"</{row_tag}>"
    escaped_tag = re.escape(row_tag)
    file_path = col("_metadata.file_path")
    start_pattern = rf"""<{escaped_tag}(?=[\s/>])(?:[^>"'/]++|"[^"]*+"|'[^']*+')*+"""
    file_filter = lit(True) if files is None else files
    chunks = spark.read.text(path, lineSep=end_tag).filter(file_filter)
    markup = regexp_replace(
        "value", f"(?s){_CDATA_PATTERN}|{_XML_COMMENT_OR_PI_PATTERN}", ""
    )

    non_utf8_pattern = r"""<\?xml[^>]*encoding\s*=\s*["'](?!(?i:utf-8))"""
    unclosed_pattern = r"<!--|<!\[|<\?(?!xml\s)"
    unsafe_pattern = rf"(?s){unclosed_pattern}|<!ENTITY|\x00|</{escaped_tag}\s|{start_pattern}>.*{start_pattern}|{non_utf8_pattern}"
    unsafe_chunks = chunks.filter(
        markup.rlike(unsafe_pattern) | ~is_valid_utf8("value")
    )
    # Collects at most one path per file, which is smaller than Spark's own file listing for the scan.
    needs_fallback = file_path.isin(
        [name for (name,) in unsafe_chunks.select(file_path).distinct().collect()]
    )
    fallback_rows = (
        spark.read.schema(schema)
        .options(**VERBATIM_XML_OPTIONS)
        .xml(path, rowTag=row_tag)
    )

    text = concat(
        regexp_replace(
            "value", f"(?s)({_CDATA_PATTERN})|{_XML_COMMENT_OR_PI_PATTERN}", "$1"
        ),
        lit(end_tag),
    )
    rows = regexp_extract_all(
        text, lit(f"(?s){_CDATA_PATTERN}|({start_pattern}(?:/>|>.*))")
    )
    parsed = transform(
        array_remove(rows, ""), lambda row: from_xml(row, schema, VERBATIM_XML_OPTIONS)
    )
    return (
        chunks.filter(~needs_fallback)
        .select(inline(parsed))
        .union(fallback_rows.filter(needs_fallback))
    )


def read_mixed_folder(
    spark: SparkSession,
    folder: str,
    fields: Sequence[str],
    row_tag: str,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Read ``fields`` as strings from all ``.csv``, ``.json`` and ``.xml`` files in a directory.

    Files with other extensions, or with a name in ``exclude``, are never opened.
    """
    require_no_hidden_files(spark, folder, ".csv", ".json", ".xml")
    schema = build_string_schema(fields)
    file_name = col("_metadata.file_name")

    def build_file_filter(extension: str) -> Column:
        return file_name.endswith(extension) & ~file_name.isin(list(exclude))

    return union_by_name(
        [
            parse_csv_by_header(
                scan_lines(spark, folder, files=build_file_filter(".csv")), fields
            ),
            parse_json_lines(
                scan_lines(spark, folder, files=build_file_filter(".json")), schema
            ),
            read_xml(spark, folder, schema, row_tag, files=build_file_filter(".xml")),
        ]
    )


def parse_mixed_files(
    files: DataFrame, fields: Sequence[str], row_tag: str
) -> DataFrame:
    """Parse small files stored as ``file_path``, ``file_text`` rows, like ``read_mixed_folder``.

    Handles all three formats in one pass, parsing each file into an array of records by its extension.
    """
    path = col("file_path")
    text = col("file_text")
    records = (
        when(path.endswith(".csv"), parse_csv_document(text, fields))
        .when(path.endswith(".json"), parse_json_lines_document(text, fields))
        .when(path.endswith(".xml"), parse_xml_document(text, fields, row_tag))
    )
    return files.select(inline(records))
