"""Land the record stream, unchanged, in the hour partitions of the raw zone."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wearline.schema import HOUR_COLUMNS
from wearline.sources.zones import pack_files, to_raw_lines
from wearline.streaming.running import start

FLUSH_INTERVAL = "60 seconds"
FLUSH_BYTES = 5 * 10**6


def land_records(
    records: DataFrame,
    path: str,
    every: str | None = FLUSH_INTERVAL,
    flush_bytes: int = FLUSH_BYTES,
) -> StreamingQuery:
    """Write each record's line as uncompressed text. The file sink's metadata log guarantees exactly-once output.

    A file is rolled when its trigger interval ends or the next line would take it over ``flush_bytes``. An interval's
    files become visible together when it ends. No shuffle is needed: records are roughly in arrival order, so each
    task writes to few hour partitions and a high-volume hour is spread across many tasks.
    """
    writer = (
        pack_files(to_raw_lines(records), flush_bytes)
        .writeStream.format("text")
        .partitionBy(*HOUR_COLUMNS)
    )
    writer = writer.options(path=path, compression="none", maxRecordsPerFile=1)
    return start(records.sparkSession, writer, path, every)
