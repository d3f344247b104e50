"""Options and validation shared by all file-based jobs."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from catchment import filesystem
from catchment.errors import OverlappingPathsError


@dataclass(frozen=True)
class BadLinePolicy:
    """Controls how a job handles malformed lines.

    In strict mode, the job fails before writing any output. Otherwise the lines go to a quarantine folder
    (`<output>.quarantine` by default), with one table per input.
    """

    strict: bool = False
    quarantine_folder: str | None = None

    def table_path(self, output_path: str, input_name: str) -> str | None:
        if self.strict:
            return None
        return f"{self.quarantine_folder or sibling_path(output_path, 'quarantine')}/{input_name}"


def sibling_path(output_path: str, suffix: str) -> str:
    """Return a path next to the output folder, for side outputs that must stay separate from the main output."""
    return f"{output_path.rstrip('/')}.{suffix}"


def require_no_path_overlap(
    spark: SparkSession, output_path: str, *protected_paths: str
) -> None:
    """Raise `OverlappingPathsError` if overwriting the output folder would delete a protected path."""
    for path in protected_paths:
        if filesystem.contains(spark, output_path, path):
            raise OverlappingPathsError(
                f"{path} lies inside the output folder {output_path}"
            )
