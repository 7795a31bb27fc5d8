"""Read the captured live feed from text files of server-sent events.

The process that holds the connection rolls over to a new file every few seconds or megabytes, and
moves each completed file into one landing directory. File names are increasing numbers, such as
epoch seconds or milliseconds: ``1743638400000.txt``. While a file is being written, its name must
begin with a dot or an underscore.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.clock import from_zoned

LINES_PER_FILE = 10**6
MAX_FILE_NUMBER = 2**63 // LINES_PER_FILE - 1

# Reject leading zeros and other extensions so that each file name maps to a unique number.
_FILE_NAME_PATTERN = r"\A(0|[1-9][0-9]*)\.txt\z"
# Server-sent event lines end in CRLF, LF or CR.
_LINE_END_PATTERN = r"\r\n|[\r\n]"
_INVALID_FILE_ERROR = (
    f"the capture %s cannot be placed: it must be named <number>.txt, with a number up to "
    f"{MAX_FILE_NUMBER}, and hold at most {LINES_PER_FILE} lines; rename or split it and restart"
)


def stream_feed_files(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the captured lines with the columns of ``schemas.FEED_LINES``.

    Each file is treated as one connection, and its modification time becomes ``received_at``. Line
    IDs are derived from the file number and line index, so they are unique and stable across
    restarts. A file with an invalid name or too many lines fails the stream until it is fixed.
    """
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, ignoreMissingFiles=True
    )
    text = F.regexp_replace("value", rf"(?:{_LINE_END_PATTERN})\z", "")
    lines = reader.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("name"),
        F.regexp_extract("_metadata.file_name", _FILE_NAME_PATTERN, 1)
        .try_cast("bigint")
        .alias("connection_id"),
        from_zoned(F.col("_metadata.file_modification_time")).alias("received_at"),
        F.posexplode(F.split(text, _LINE_END_PATTERN)).alias("place", "line_text"),
    )
    file_number = F.col("connection_id")
    line_index = F.col("place")
    is_valid = (file_number <= MAX_FILE_NUMBER) & (line_index < LINES_PER_FILE)
    validation_error = F.raise_error(F.format_string(_INVALID_FILE_ERROR, "name"))
    valid_lines = lines.where(F.when(is_valid, True).otherwise(validation_error))
    line_id = (file_number * LINES_PER_FILE + line_index).alias("line_id")
    return valid_lines.select(line_id, "connection_id", "received_at", "line_text")
