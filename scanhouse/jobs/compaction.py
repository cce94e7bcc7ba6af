"""Compact the small fact files produced by daily and streaming loads."""

import logging
from typing import NamedTuple

from scanhouse.sources.partitioned import SMALL_FILE_BYTES
from scanhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class CompactionReport(NamedTuple):
    """Counts of compacted partition directories, input files and output files."""

    folders: int = 0
    files_before: int = 0
    files_after: int = 0


def compact_facts(
    warehouse: Warehouse, small_file_bytes: int = SMALL_FILE_BYTES
) -> CompactionReport:
    """Compact the small files in each date partition that has more than one, sorting by hub and status.

    Larger files and other partitions are neither read nor rewritten. Spark's ``advisoryPartitionSizeInBytes``
    sets the output file size. Must not run concurrently with a load. If the job is interrupted, fact table
    reads fail until the next compaction or fact write completes the rewrite.
    """
    warehouse.finish_rewrite()
    table = warehouse.fact_files
    initial_count = len(table.files())
    small_files = table.small_files(small_bytes=small_file_bytes)
    table.rewrite(small_files)
    reduction = initial_count - len(table.files())
    report = CompactionReport(
        len({file.parent for file in small_files}),
        len(small_files),
        len(small_files) - reduction,
    )
    log.info("compaction: %d folders went from %d files to %d", *report)
    return report
