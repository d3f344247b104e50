"""File streams over an input directory, and backfills that replay stored data through a job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from catchment import filesystem
from catchment.sources.archives import restore_files
from catchment.sources.lines import with_split_metadata
from catchment.streaming.job import StreamJob

# Include files in subdirectories and files that arrive with an old modification time.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Stream rows from Parquet files as they arrive. Options such as `maxFilesPerTrigger` go to the file source."""
    return (
        spark.readStream.schema(schema)
        .options(**_FILE_SOURCE_OPTIONS | options)
        .parquet(input_dir)
    )


def read_text_stream(spark: SparkSession, input_dir: str, **options: str) -> DataFrame:
    """Stream lines from text files as they arrive, using each file's full path as `file_name`."""
    text_df = spark.readStream.options(**_FILE_SOURCE_OPTIONS | options).text(input_dir)
    return with_split_metadata(text_df, F.col("_metadata.file_path"))


def backfill_from_table(
    job: StreamJob, df: DataFrame, num_runs: int = 3, arrival: str = "arrived_at"
) -> DataFrame:
    """Backfill a new job with stored rows in arrival order, and return its result.

    Rows are split into `num_runs` equal arrival-time intervals. The stream stops after each interval and restarts
    from its checkpoint for the next, as it would under a scheduler.
    """
    arrival_micros = F.unix_micros(arrival)
    min_micros, max_micros = df.agg(
        F.min(arrival_micros), F.max(arrival_micros)
    ).first()
    if min_micros is None:
        return job.result()
    delivery_id = F.expr(
        f"(unix_micros({arrival}) - ({min_micros})) DIV {(max_micros - min_micros) // num_runs + 1}"
    )
    df.withColumn("delivery", delivery_id).write.partitionBy("delivery").parquet(
        f"{job.folder}/waiting"
    )
    for dir_name in (f"delivery={run_index}" for run_index in range(num_runs)):
        if filesystem.exists(job.spark, f"{job.folder}/waiting/{dir_name}"):
            job.catch_up(
                read_parquet_stream(
                    job.spark, _replay_deliveries(job, [dir_name]), df.schema
                )
            )
    return job.result()


def backfill_from_files(
    job: StreamJob, archive_df: DataFrame, num_runs: int = 3
) -> DataFrame:
    """Backfill a new job with archived text files, processing a subset per run, and return its result."""
    dir_names = filesystem.list_names(
        job.spark, restore_files(archive_df, f"{job.folder}/waiting"), "file_name="
    )
    for run_index in range(min(num_runs, len(dir_names))):
        job.catch_up(
            read_text_stream(
                job.spark, _replay_deliveries(job, dir_names[run_index::num_runs])
            )
        )
    return job.result()


def _replay_deliveries(job: StreamJob, dir_names: Sequence[str]) -> str:
    input_dir = f"{job.folder}/inbox"
    for dir_name in dir_names:
        filesystem.move(
            job.spark, f"{job.folder}/waiting/{dir_name}", f"{input_dir}/{dir_name}"
        )
    return input_dir
