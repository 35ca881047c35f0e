"""Streaming query execution, triggers and micro-batch size limits."""

from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter

from tillwatch.sources.files import join_path

# By default Spark ignores new files whose modification time is over a week older than the newest file's.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size limits for a streaming query.

    Attributes:
        max_bytes: Maximum input bytes per micro-batch; remaining input is deferred to the next batch.
        max_files: If set, the maximum number of files per micro-batch, used instead of `max_bytes`.
        every_seconds: If set, the query keeps running with this processing-time trigger interval.
            Otherwise it processes all available data and stops.
    """

    max_bytes: int = 256 * 1024**3
    max_files: int | None = None
    every_seconds: int | None = None

    @property
    def read_options(self) -> dict[str, str]:
        """Options for Spark's file stream source."""
        if self.max_files is not None:
            return {**_MAX_FILE_AGE_OPTIONS, "maxFilesPerTrigger": str(self.max_files)}
        return {**_MAX_FILE_AGE_OPTIONS, "maxBytesPerTrigger": str(self.max_bytes)}


CATCH_UP_TRIGGER = Pace()


def run_stream(writer: DataStreamWriter, folder: str, trigger_config: Pace) -> None:
    """Start a streaming query and block until it terminates.

    The checkpoint is stored in the job's output folder because batch IDs tie it to the tables there.
    Only move or reset the folder as a whole.
    """
    if trigger_config.every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{trigger_config.every_seconds} seconds"
        )
    query = writer.option("checkpointLocation", join_path(folder, "progress")).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
