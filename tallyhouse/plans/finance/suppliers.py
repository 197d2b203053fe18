"""Parse and validate suppliers from unquoted CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from tallyhouse.functions.numbers import parse_identifier
from tallyhouse.functions.text import name_key
from tallyhouse.operators.lookups import Lookup
from tallyhouse.operators.routing import ValidationResult, screen
from tallyhouse.operators.selection import first_per_key
from tallyhouse.sources.lines import parse_unquoted_csv

COLUMNS = ("supplier_id", "supplier_name", "contact_name", "phone")
MAX_LENGTHS = {"supplier_name": 50, "contact_name": 50, "phone": 25}


def validate_suppliers(lines: DataFrame) -> ValidationResult:
    """Validate lines against the supplier schema. Invalid lines are rejected, never truncated."""
    supplier_id = parse_identifier(col("supplier_id"))
    rejection_rules = {
        "field_count": col("field_count") != len(COLUMNS),
        "bad_supplier_id": supplier_id.isNull(),
        **{
            f"{name}_too_long": length(name) > limit
            for name, limit in MAX_LENGTHS.items()
        },
    }
    accepted, rejected = screen(parse_unquoted_csv(lines, COLUMNS), rejection_rules)
    typed = accepted.withColumn("supplier_id", supplier_id)
    return ValidationResult(
        typed.drop("line", "field_count"), rejected.drop(*COLUMNS, "field_count")
    )


def supplier_contact_lookup(
    suppliers: DataFrame, ignore_accents: bool = False
) -> Lookup:
    """Build a contact and phone lookup from the first row per ``supplier`` (its ``name_key``)."""
    keyed = suppliers.withColumn("supplier", name_key("supplier_name", ignore_accents))
    contacts = first_per_key(keyed, ["supplier"], ["file_path", "line_no"]).select(
        "supplier",
        col("contact_name").alias("supplier_contact_name"),
        col("phone").alias("supplier_phone"),
    )
    return Lookup(contacts, ["supplier"])
