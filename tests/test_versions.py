"""Test atomic writes of metadata files and versioned outputs."""

import pytest

from scanhouse.schemas import BIGINT, build_schema
from scanhouse.sources.files import Folder
from scanhouse.sources.versions import VersionedOutput
from tests.support import SimulatedCrash, stopping_at, values


def test_only_first_committed_write_per_version_is_visible(spark, tmp_path):
    versions = VersionedOutput(Folder(spark, str(tmp_path)), build_schema(id=BIGINT))
    assert versions.latest()[0] == -1 and versions.read().isEmpty()

    for version, value in [(10, 100), (2, 20), (9, 90), (9, 91)]:
        versions.write(version, spark.range(value, value + 1))
    with stopping_at(Folder, "write_bytes"):
        versions.add(spark.range(1))

    assert [version for version, _ in versions.finished()] == [10, 9, 2]
    assert values(versions.read(), "id") == [20, 90, 100]
    assert values(versions.latest(before=10)[1], "id") == [90]


def test_earlier_versions_are_listed_across_buckets_of_100(spark, tmp_path):
    versions = VersionedOutput(Folder(spark, str(tmp_path)), build_schema(id=BIGINT))
    for version in (7, 99, 100, 320):
        versions.write(version, spark.range(1))

    assert [version for version, _ in versions.finished(before=320)] == [100, 99, 7]


@pytest.mark.parametrize("whole_writes", [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_metadata_stays_readable_after_two_consecutive_partial_writes(
    spark, tmp_path, whole_writes
):
    folder = Folder(spark, str(tmp_path))
    original_write = Folder.write_bytes
    folder.write_note("note", expected := {"by": "first"})

    for writer_id, completed_writes in enumerate(whole_writes):
        lengths = iter([None] * completed_writes + [3])

        def write_or_crash(folder, name, content, lengths=lengths):
            original_write(folder, name, content[: (length := next(lengths))])
            if length:
                raise SimulatedCrash

        with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Folder, "write_bytes", write_or_crash)
            folder.write_note("note", {"by": writer_id})
        expected = {"by": writer_id} if completed_writes else expected
        assert folder.read_note("note") == expected
