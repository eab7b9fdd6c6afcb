"""Work folders are deleted once the result that needed them is written."""

from pathlib import Path

import pytest

from lapdelta.sources.workspace import settle, stash, work_root


def _folders(spark, label):
    return list(Path(work_root(spark).removeprefix("file:")).glob(f"{label}-*"))


def test_settle_keeps_the_result_and_deletes_what_led_to_it(spark):
    outside = stash(spark.range(5), "settle-outside")

    def inner():
        return stash(outside.where("id > 0"), "settle-step").where("id > 1")

    def outer():
        return settle(spark, inner, "settle-inner").where("id > 2")

    found = settle(spark, outer, "settle-result")
    assert sorted(row.id for row in found.collect()) == [3, 4]
    assert outside.count() == 5
    assert len(_folders(spark, "settle-result")) == 1
    assert not _folders(spark, "settle-step") and not _folders(spark, "settle-inner")


def test_settle_leaves_folders_of_a_failed_job(spark):
    def job():
        stash(spark.range(1), "settle-failed")
        raise RuntimeError("made up")

    with pytest.raises(RuntimeError, match="made up"):
        settle(spark, job, "settle-result")
    assert len(_folders(spark, "settle-failed")) == 1
    assert stash(spark.range(1), "settle-after").count() == 1
