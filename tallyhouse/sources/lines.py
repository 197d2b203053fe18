"""Read text files as numbered lines and records, for loads that depend on position in the file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    decode,
    explode,
    get,
    lead,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_replace,
    sequence,
    shiftright,
    size,
    split,
    struct,
    translate,
    when,
)

from tallyhouse.operators.aggregates import concat_in_order
from tallyhouse.operators.ordering import number_in_read_order, with_position
from tallyhouse.operators.parsing import with_parsed
from tallyhouse.sources.workspace import materialize

# Spark can decode Latin-1 but not Windows-1252. The two differ only in bytes 0x80 to 0x9F.
_CONTROL_BYTES = bytes(range(0x80, 0xA0))
_AS_LATIN_1 = _CONTROL_BYTES.decode("latin-1")
_AS_CP1252 = _CONTROL_BYTES.decode("cp1252", errors="replace")

# Match a CSV line whose last field has an unclosed quote.
_QUOTED_TEXT_PATTERN = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT_PATTERN}\z'
)

# Quote state is tracked in blocks of 2**QUOTE_BLOCK_BITS lines, each processed by a single task.
QUOTE_BLOCK_BITS = 16


def file_split() -> Column:
    """Return a struct identifying a row's input split, sortable by path and then offset."""
    return struct("_metadata.file_path", "_metadata.file_block_start")


def explode_lines(files: DataFrame) -> DataFrame:
    """Split file contents on LF or CRLF into rows of ``file_path``, ``line_no`` and ``line``."""
    lines_df = files.select("file_path", posexplode(split("file_text", r"\r?\n")))
    line_no = (col("pos") + 1).cast("bigint")
    return lines_df.select(
        "file_path", line_no.alias("line_no"), col("col").alias("line")
    )


def scan_lines(
    spark: SparkSession,
    path: str | list[str],
    encoding: str = "UTF-8",
    files: Column | None = None,
    nested: bool = False,
) -> DataFrame:
    """Read the files under ``path`` as ``file_path`` and ``line``, splitting on LF or CRLF.

    Args:
        encoding: ``UTF-8``, ``ISO-8859-1`` or ``windows-1252``.
        files: a filter on ``_metadata``. Files that do not match are never opened.
        nested: whether to read subdirectories recursively.
    """
    raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=nested)
    line = regexp_replace(_decode(col("value"), encoding), r"\r\z", "")
    filtered_df = raw_df if files is None else raw_df.filter(files)
    return filtered_df.select("_metadata.file_path", line.alias("line"))


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` per file, even when multiple tasks read the same file."""
    return number_in_read_order(lines_df, file_split(), "line_no", ["file_path"])


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read the files under ``path`` as ``line_no``, ``file_path`` and ``line``."""
    return add_line_numbers(scan_lines(spark, path, encoding))


def parse_unquoted_csv(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split comma-separated lines into string columns, treating quotes as ordinary characters.

    Each file's header and empty lines are skipped. The result includes ``line`` and
    ``field_count`` so that a load can quarantine malformed lines.
    """
    data_df = lines_df.filter((col("line_no") > 1) & (col("line") != ""))
    fields = col("fields")
    return with_parsed(data_df, fields=split("line", ",")).select(
        "file_path",
        "line_no",
        "line",
        size(fields).alias("field_count"),
        *(get(fields, index).alias(name) for index, name in enumerate(columns)),
    )


def read_csv_records(
    spark: SparkSession, path: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read CSV files as ``record_no`` and ``raw_record``. See ``assemble_csv_records``."""
    return assemble_csv_records(scan_lines(spark, path, encoding)).drop("file_path")


def assemble_csv_records(scanned_df: DataFrame) -> DataFrame:
    """Assemble scanned lines into CSV records, allowing line breaks inside quoted fields.

    Returns ``file_path``, ``record_no`` and ``raw_record``. ``record_no`` is the record's starting
    line number, counted across all files in path order. If a quote is still open at the end of a
    file, each line it spans becomes a separate record.

    Spark's multiline CSV reader uses a single task per file. This function reads lines in parallel,
    uses two flags per line to identify multiline records, and regroups only those lines.
    """
    lines_df = number_in_read_order(scanned_df, file_split(), "line_no")
    open_quote_df = with_position(_find_open_quote_lines(lines_df), ["line_no"], "nth")
    spans_df = open_quote_df.groupBy("file_path", col("line_no") - col("nth")).agg(
        F.min("line_no").alias("record_no"), (F.max("line_no") + 1).alias("line_no")
    )
    line_key = ["file_path", "line_no"]
    file_ends_df = lines_df.groupBy("file_path").agg(
        F.max("line_no").alias("last_line")
    )
    closed_spans_df = spans_df.join(file_ends_df, "file_path").filter(
        "line_no <= last_line"
    )
    line_numbers = explode(sequence("record_no", "line_no")).alias("line_no")
    parts_df = materialize(
        closed_spans_df.select("file_path", line_numbers, "record_no")
    )
    single_line_df = lines_df.join(parts_df, line_key, "left_anti").select(
        *line_key, "line"
    )
    record_key = ["file_path", "record_no"]
    multiline_df = concat_in_order(
        lines_df.join(parts_df, line_key),
        record_key,
        "line",
        "line_no",
        "\n",
        "raw_record",
    )
    return multiline_df.select(*record_key, "raw_record").union(single_line_df)


def _find_open_quote_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that end inside a quoted field.

    Each line is evaluated from both starting states: inside and outside a quote. If the results
    agree, the line resets the state to a known value (``settles``). Otherwise it preserves or
    toggles the state (``flips``), which then follows from the number of toggles since the last
    reset. A block of lines reduces to one such transition, so one row per block is enough to
    propagate the state through a file.
    """
    from_closed = col("line").rlike(_UNCLOSED_QUOTE_PATTERN)
    from_open = concat(lit('"'), "line").rlike(_UNCLOSED_QUOTE_PATTERN)
    block_id = shiftright("line_no", QUOTE_BLOCK_BITS)
    flags = {
        "block": block_id,
        "settles": from_closed == from_open,
        "flips": from_closed,
    }
    window = Window.partitionBy("file_path", "block").orderBy("line_no")
    flags_df = lines_df.withColumns(flags).drop("line")
    state_df = _accumulate_quote_state(flags_df, window).withColumn(
        "last", lead("block").over(window).isNull()
    )
    candidates_df = materialize(state_df.filter("flips OR NOT settles OR last"))

    blocks_df = _accumulate_quote_state(
        candidates_df.filter("last"), Window.partitionBy("file_path").orderBy("block")
    )
    starts_open_df = blocks_df.filter("flips").selectExpr(
        "file_path", "block + 1 AS block", "1 AS open"
    )
    inherits_open_quote = ~col("settles") & col("open").isNotNull()
    joined_df = candidates_df.join(starts_open_df, ["file_path", "block"], "left")
    return joined_df.filter(col("flips") != inherits_open_quote).select(
        "file_path", "line_no"
    )


def _accumulate_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Set ``settles`` and ``flips`` to the combined effect of all transitions up to each row."""
    flip = col("flips").cast("int")
    df = transitions_df.withColumn("total", F.sum(flip).over(window))
    pre_reset_flips = F.max(when(col("settles"), col("total") - flip)).over(window)
    is_odd = (col("total") - coalesce(pre_reset_flips, lit(0))) % 2 == 1
    return df.withColumns(
        {"settles": pre_reset_flips.isNotNull(), "flips": is_odd}
    ).drop("total")


def _decode(text: Column, encoding: str) -> Column:
    if encoding == "UTF-8":
        return make_valid_utf8(text)
    if encoding == "windows-1252":
        return translate(_decode(text, "ISO-8859-1"), _AS_LATIN_1, _AS_CP1252)
    return decode(text.cast("binary"), encoding)
