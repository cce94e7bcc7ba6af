"""Live data quality counts for the lines in the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanhouse.functions.rules import is_quarantined
from scanhouse.operators.json_lines import decode_lines, is_blank_line
from scanhouse.schemas import BIGINT, DATE, STRING, build_schema
from scanhouse.streaming.live_table import LiveTable

_LINE_COUNT_COLUMNS = (
    "blank_lines",
    "malformed_lines",
    "quarantined_lines",
    "valid_lines",
)


class QualityMonitor(LiveTable):
    """Counts of blank, malformed, quarantined and valid lines per source file in a stream."""

    schema = build_schema(
        batch_date=DATE,
        file_name=STRING,
        line_count=BIGINT,
        **dict.fromkeys(_LINE_COUNT_COLUMNS, BIGINT)
    )
    key = ("batch_date", "file_name")

    def follow(self, feed: DataFrame) -> DataFrame:
        line_category = (
            F.when(is_blank_line(), "blank_lines")
            .when(F.col("is_malformed"), "malformed_lines")
            .when(is_quarantined(), "quarantined_lines")
            .otherwise("valid_lines")
        )
        lines_by_file = (
            decode_lines(feed, keep_blank=True)
            .withColumn("kind", line_category)
            .groupBy(*self.key)
        )
        # A null line_text is a tombstone for a file whose delivery was overwritten.
        line_count = F.when(F.count("*") == F.count("line_text"), F.count("*")).alias(
            "line_count"
        )
        return lines_by_file.agg(
            line_count,
            *(
                F.count_if(F.col("kind") == name).alias(name)
                for name in _LINE_COUNT_COLUMNS
            )
        )

    def read(self) -> DataFrame:
        """Return the counts for files that have not been replaced."""
        return super().read().dropna(subset="line_count")
