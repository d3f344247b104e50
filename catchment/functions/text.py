"""Column expressions for parsing and formatting point and adjacency list lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from catchment.functions.geometry import is_finite

OK = "ok"

# An ASCII decimal number with optional sign, exponent and surrounding spaces. A cast alone would also
# accept tabs, hexadecimal numbers and type suffixes.
_NUMBER = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"
_POINT_LINE = rf"\A{_NUMBER},{_NUMBER}(?:,|\z)"
_ID_LINE = r"\A[0-9][0-9,]*+\z"


def is_blank(line: Column) -> Column:
    """Return whether the line is null, empty or all spaces."""
    return line.isNull() | (F.trim(line) == "")


def parse_point_fields(line: Column) -> tuple[Column, Column]:
    """Parse the first two comma-separated fields as doubles. Both are null unless both are numeric."""
    is_numeric = line.rlike(_POINT_LINE)
    xy_text = F.substring_index(line, ",", 2)
    x, y = (
        F.when(is_numeric, F.substring_index(xy_text, ",", count).try_cast("double"))
        for count in (1, -1)
    )
    return x, y


def point_status(line: Column, x: Column, y: Column) -> Column:
    """Return the parse status of a point line: `ok`, `blank`, `one_field` or `bad_number`."""
    return (
        F.when(is_finite(x) & is_finite(y), OK)
        .when(is_blank(line), "blank")
        .when(~line.contains(","), "one_field")
        .otherwise("bad_number")
    )


def parse_id_fields(line: Column) -> Column:
    """Parse a line of comma-separated ids into an array, ignoring trailing commas.

    The array is null if the line contains anything but digits and commas. An element is null if its field
    is empty or overflows a bigint.
    """
    fields = F.split(F.rtrim(line, F.lit(",")), ",")
    return F.when(line.rlike(_ID_LINE), fields.try_cast("array<bigint>"))


def adjacency_status(line: Column, ids: Column) -> Column:
    """Return the parse status of an adjacency list line: `ok`, `blank` or `bad_id`."""
    # Ids are never negative, so array_contains returns false if every element is non-null, and null otherwise.
    all_ids_valid = F.array_contains(ids, -1).isNotNull()
    return F.when(all_ids_valid, OK).when(is_blank(line), "blank").otherwise("bad_id")


def format_delimited_line(*cols: str, separator: str = ",") -> Column:
    """Format the columns as a delimited line. Doubles keep enough precision to round-trip."""
    return F.concat_ws(separator, *(F.col(name).cast("string") for name in cols))


def format_tuple_line(*cols: str) -> Column:
    """Format the columns as `(a,b)`."""
    return F.concat(F.lit("("), format_delimited_line(*cols), F.lit(")"))


def format_adjacency_line(vertex_col: str, neighbours_col: str) -> Column:
    """Format a vertex and its array of neighbours as `id,n1,n2,...`."""
    return F.concat_ws(
        ",",
        F.col(vertex_col).cast("string"),
        F.col(neighbours_col).cast("array<string>"),
    )
